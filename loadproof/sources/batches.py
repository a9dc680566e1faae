"""A Parquet table written incrementally in numbered batches."""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from loadproof.sources.storage import (
    SUCCESS_MARKER,
    join_path,
    list_committed_folders,
    empty_table,
    exists,
    write_parquet,
)

BATCH_COLUMN = "batch"


class BatchTable:
    """A table with one partition per batch.

    Writes are idempotent: rewriting a batch overwrites its partition, and readers see only committed batches.
    Retrying a failed batch therefore neither loses nor duplicates rows. An upsert writes only the changed
    rows to a new batch, and `get_latest_rows` selects them over older versions.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        partition_names = list_committed_folders(self.spark, self.location)
        return sorted(
            int(name.removeprefix(f"{BATCH_COLUMN}=")) for name in partition_names
        )

    def batches_after(self, batch_id: int) -> list[int]:
        """Return the consecutive committed batch ids after ``batch_id``, without listing all partitions."""
        return list(
            takewhile(
                lambda n: exists(
                    self.spark, join_path(self._folder(n), SUCCESS_MARKER)
                ),
                count(batch_id + 1),
            )
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the DataFrame as the given batch, overwriting its partition."""
        write_parquet(df.select(self.schema.names), self._folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(batch_ids).drop(BATCH_COLUMN)

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LongType())])
        paths = [
            self._folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )

    def _folder(self, batch_id: int) -> str:
        return join_path(self.location, f"{BATCH_COLUMN}={batch_id}")


def get_latest_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch`` for each key. Keys must be unique within a batch."""
    row = struct(*(name for name in df.columns if name != BATCH_COLUMN))
    return (
        df.groupBy(*key_columns)
        .agg(max_by(row, BATCH_COLUMN).alias("newest"))
        .select("newest.*")
    )
