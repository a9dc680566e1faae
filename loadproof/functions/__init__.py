"""Column expressions shared by the operators. All use Spark built-ins, so they run entirely in the JVM."""

from loadproof.functions.logic import (
    all_of,
    all_set,
    any_of,
    first_case,
    named,
    or_zero,
)
from loadproof.functions.sketches import distinct_sketch, merged_estimate
from loadproof.functions.text import (
    fold,
    fold_literal,
    is_digits,
    joined_names,
    restored_digits,
    strung_together,
)

__all__ = [
    "all_of",
    "all_set",
    "any_of",
    "distinct_sketch",
    "first_case",
    "fold",
    "fold_literal",
    "is_digits",
    "joined_names",
    "merged_estimate",
    "named",
    "or_zero",
    "restored_digits",
    "strung_together",
]
