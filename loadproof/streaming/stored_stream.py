"""Streaming queries that maintain an output table with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadproof.session import STREAM_SETTINGS, default_settings
from loadproof.sources.batches import BATCH_COLUMN, BatchTable, get_latest_rows
from loadproof.sources.staging import Staging
from loadproof.sources.storage import join_path, write_parquet

Transform = Callable[[DataFrame], DataFrame]

BATCHES_PER_SNAPSHOT = 50


@dataclass(frozen=True)
class Landing:
    """A directory of incoming Parquet files for a table, with an optional file limit per micro-batch."""

    folder: str
    files_per_batch: int | None = None

    def into(self, staging: Staging, table: str) -> Staging:
        """Return a copy of the staging area that reads ``table`` as a stream with its declared schema."""
        reader = staging.spark.readStream.schema(staging.layout.schemas[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return staging.replacing(**{table: reader.parquet(self.folder)})


def upsert_on(key: Sequence[str]) -> Transform:
    """Return a ``merge`` function for `StoredStream` that keeps the latest row for each key."""
    return lambda changes_df: get_latest_rows(changes_df, key)


class StoredStream:
    """A streaming query and the table it maintains in the ``output`` directory.

    Spark's checkpoint tracks the files read by each micro-batch and any aggregation state. Each batch
    writes only its changes, and a replayed batch overwrites its own output, so no rows are lost or
    duplicated. There is no watermark: a load is finite, and late rows are always included.

    Args:
        stream_df: The streaming DataFrame. Aggregations emit the groups updated by each batch.
        finish: Batch transform that converts each micro-batch of ``stream_df`` into the rows to write.
        schema: Output schema, defaulting to that of ``stream_df``. `read` omits columns prefixed with ``_``.
        merge: Reduces the change log, including its ``batch`` column, to the current rows. The result is
            snapshotted periodically to bound read cost. If omitted, the table is append-only.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        output: str,
        *,
        finish: Transform | None = None,
        schema: StructType | str | None = None,
        merge: Transform | None = None,
    ) -> None:
        self._stream = stream_df
        self._finish = finish
        self._merge = merge
        self._checkpoint = join_path(output, "checkpoint")
        self._pending = join_path(output, "pending")
        self._changes = BatchTable(
            stream_df.sparkSession,
            join_path(output, "changes"),
            schema or stream_df.schema,
        )
        self._snapshots = BatchTable(
            stream_df.sparkSession, join_path(output, "snapshots"), self._changes.schema
        )

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``.

        Uses the RocksDB state store unless the session configures another provider.
        """
        writer = self._stream.writeStream.outputMode("update").option(
            "checkpointLocation", self._checkpoint
        )
        with default_settings(self._stream.sparkSession, STREAM_SETTINGS):
            return (
                (writer.trigger(**trigger) if trigger else writer)
                .foreachBatch(self._store)
                .start()
            )

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""
        df = self._current()
        return df.select([name for name in df.columns if not name.startswith("_")])

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._finish and self._merge:
            # Stateful streams run without AQE, and their micro-batches have no size statistics. Reread the batch
            # in the outer session so small batches are broadcast and skewed keys are split as in a batch job.
            write_parquet(batch_df, self._pending)
            batch_df = self._stream.sparkSession.read.schema(batch_df.schema).parquet(
                self._pending
            )
        self._changes.write(
            self._finish(batch_df) if self._finish else batch_df, batch_id
        )
        # Batch IDs are consecutive, so the range to merge can be computed without listing earlier batches.
        if self._merge and (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            prev_snapshot_id = batch_id - BATCHES_PER_SNAPSHOT
            self._snapshots.write(
                self._merged(
                    prev_snapshot_id, range(prev_snapshot_id + 1, batch_id + 1)
                ),
                batch_id,
            )

    def _current(self) -> DataFrame:
        if not self._merge:
            return self._changes.read()
        snapshot_id = max(self._snapshots.batches(), default=-1)
        return self._merged(snapshot_id, self._changes.batches_after(snapshot_id))

    def _merged(self, snapshot_id: int, batch_ids: Sequence[int]) -> DataFrame:
        """Merge a snapshot with subsequent batches. A ``snapshot_id`` of -1 means there is no snapshot."""
        snapshot_df = self._snapshots.read_numbered(
            [snapshot_id] if snapshot_id >= 0 else []
        )
        return self._merge(
            snapshot_df.union(self._changes.read_numbered(batch_ids))
        ).drop(BATCH_COLUMN)
