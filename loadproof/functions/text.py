"""String normalization, validation and concatenation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_set,
    concat_ws,
    lit,
    lpad,
    nullif,
    regexp_extract,
    rtrim,
    sort_array,
    translate,
    upper,
    when,
)


def fold(text: Column | str) -> Column:
    """Normalize text for comparison by uppercasing it and trimming trailing spaces.

    Accents, leading spaces and all other whitespace remain significant. Unlike a case-insensitive
    collation, normalizing the values still allows hash joins and hash aggregation.
    """
    return upper(rtrim(text))


def fold_literal(text: str) -> str:
    """Apply the same normalization as `fold` to a Python string."""
    return text.rstrip(" ").upper()


def is_digits(text: Column | str, num_digits: int) -> Column:
    """Return whether the text is exactly ``num_digits`` ASCII digits, ignoring trailing spaces."""
    # Anchor with \z because $ would also match before a trailing newline.
    return rtrim(text).rlike(rf"\A[0-9]{{{num_digits}}}\z")


def restored_digits(text: Column | str, num_digits: int) -> Column:
    """Normalize a malformed integer string to ``num_digits`` digits, or return null if it is not clearly recoverable.

    Handles missing or extra leading zeros, a '.0' suffix, surrounding whitespace and full-width digits.
    """
    normalized = translate(text, "０１２３４５６７８９", "0123456789")
    whitespace = r"[ \t\r\n\xa0]*"
    digits = regexp_extract(
        normalized,
        rf"\A{whitespace}0*([0-9]{{1,{num_digits}}})(?:\.0+)?{whitespace}\z",
        1,
    )
    return lpad(nullif(digits, lit("")), num_digits, "0")


def strung_together(fragments: Iterable[tuple[Column, str]]) -> Column:
    """Concatenate the fragments whose condition is true, in order and without a separator."""
    return concat_ws("", *(when(condition, text) for condition, text in fragments))


def joined_names(name_column: Column | str) -> Column:
    """Aggregate a group's distinct names into a sorted, '; '-separated string. Intended for a fixed set of names."""
    return array_join(sort_array(collect_set(name_column)), "; ")
