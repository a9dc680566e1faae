"""Building blocks for merging corrections into a table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    ifnull,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from loadproof.errors import StagingError

_ID_BUCKETS = 4096
_MAX_SAFE_ID = 2**63 - 2**40


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row by ``order_by`` for each non-null key of a batch or streaming DataFrame.

    Nulls sort lowest. This uses an aggregate rather than a window, so hot keys are reduced on the
    map side.
    """
    latest = (
        df.where(isnotnull(key))
        .groupBy(key)
        .agg(F.max(struct(*order_by)).alias("_latest"))
    )
    return latest.select(key, "_latest.*")


def assign_new_ids(
    df: DataFrame, key: str, existing: DataFrame, id_column: str
) -> DataFrame:
    """Assign ids above the ``existing`` id range, or below it if they could overflow. ``key`` must be unique.

    Rows are hashed into buckets and numbered within each, and the buckets are interleaved in the id
    space. No task has to process all rows, and a retried task produces the same ids.
    """
    min_id, max_id = (
        bound or 0 for bound in existing.agg(F.min(id_column), F.max(id_column)).first()
    )
    if max_id > _MAX_SAFE_ID and min_id < -_MAX_SAFE_ID:
        raise StagingError(
            f"{id_column} spans all 64 bits, so there is no room for new ids"
        )
    bucket = pmod(xxhash64(key), lit(_ID_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(key)).cast("long") - 1
    )
    offset = row_index * _ID_BUCKETS + bucket + 1
    return df.withColumn(
        id_column, offset + max_id if max_id <= _MAX_SAFE_ID else min_id - offset
    )


def update_where(
    df: DataFrame, condition: Column, update: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``update`` to the rows matching the condition. Other rows bypass any join that it performs."""
    should_update = ifnull(condition, lit(False))
    return df.where(~should_update).union(
        update(df.where(should_update)).select(df.columns)
    )


def detect_changes(
    stored: DataFrame, original: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each stored row's unique ``key`` and ``columns``, flagged ``changed`` if they differ from ``original``.

    ``original`` only needs to contain the rows that could have changed.
    """
    values = struct(*columns)
    joined = stored.join(original.select(key, values.alias("_original")), key, "left")
    return joined.select(
        key, *columns, ifnull(values != col("_original"), lit(False)).alias("changed")
    )
