"""Distributed row numbering for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from loadproof.operators.joins import lookup_join
from loadproof.sources.storage import materialize


def with_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in the given order. The group column must not be null.

    A window would sort each group in a single task. Instead, the rows are range-partitioned, so a large
    group spans many partitions. A row's number is its position within its partition plus the group's
    row count in earlier partitions, and the window runs only over those per-partition counts.
    """
    partitioned = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(position_cols), "ranking")

    stats = indexed.groupBy(group_col, "_slice").agg(
        count("*").alias("_size"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_size").over(Window.partitionBy(group_col).orderBy("_slice"))
    offsets = stats.select(
        group_col, "_slice", (running_count - col("_last")).alias("_shift")
    )
    joined = lookup_join(indexed, offsets, [group_col, "_slice"], "inner")
    return joined.select(*df.columns, (col("_place") + col("_shift")).alias(output_col))
