"""Single-pass column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    rtrim,
    struct,
)
from pyspark.sql.types import ArrayType, StringType, StructField

# A frequent-items sketch that tracks n values has a count error below 3.5 / n of the total row count.
_SKETCH_ERROR_FACTOR = 3.5


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the rows, nulls and blank strings (empty or all spaces) for each non-array column."""

    def build_counts(field: StructField) -> Column:
        value = df[f"`{field.name}`"]
        is_blank = (
            rtrim(value) == "" if isinstance(field.dataType, StringType) else lit(False)
        )
        return struct(lit(field.name), count_if(isnull(value)), count_if(is_blank))

    scalar_fields = [
        field for field in df.schema if not isinstance(field.dataType, ArrayType)
    ]
    totals = df.agg(
        count("*").alias("row_count"),
        array(*map(build_counts, scalar_fields)).alias("columns"),
    )
    per_column = totals.select(
        "row_count", inline("columns").alias("column_name", "null_count", "blank_count")
    )
    return per_column.select("column_name", "row_count", "null_count", "blank_count")


def find_frequent_values(
    df: DataFrame, value: Column, min_fraction: float
) -> DataFrame:
    """Return each ``value`` found in more than ``min_fraction`` of the non-null rows, with a count ``estimate``.

    Values below half that fraction are never returned, and the estimation error is less than a quarter
    of it. Each task emits one fixed-size sketch, regardless of cardinality.
    """
    max_error = min_fraction / 4
    sketch_size = int(_SKETCH_ERROR_FACTOR / max_error) + 1
    top_k = (
        df.select(value.alias("value"))
        .where("value IS NOT NULL")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k(value, {sketch_size}, {sketch_size})").alias("top"),
        )
    )
    estimates = top_k.select("total", inline("top").alias("value", "estimate"))
    return estimates.where(
        col("estimate") >= col("total") * (min_fraction - max_error)
    ).drop("total")
