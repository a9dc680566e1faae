"""Approximate distinct counts with HyperLogLog sketches, which shuffle a few kilobytes per task instead of raw values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^16 registers give a standard error of about 0.4%.
_REGISTER_BITS = 16


def distinct_sketch(column: Column) -> Column:
    """Aggregate a group's non-null values, of any type, into a HyperLogLog sketch."""
    # Hashing first also counts empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _REGISTER_BITS)


def merged_estimate(sketch: Column | str) -> Column:
    """Merge a group's sketches and return the estimated distinct count, or 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketch, True))
