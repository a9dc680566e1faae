"""Track whether the results in an audit's output folder come from a completed run."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from loadproof.errors import StorageError
from loadproof.sources.storage import join_path, exists, read_text, write_text

STATE_FILE = "_AUDIT"


@contextmanager
def running(spark: SparkSession, output: str) -> Iterator[None]:
    """Mark the output folder incomplete on entry, and complete only if the block exits without an error."""
    write_text(spark, join_path(output, STATE_FILE), "incomplete")
    yield
    write_text(spark, join_path(output, STATE_FILE), "complete")


def require_complete(spark: SparkSession, output: str) -> None:
    """Raise `StorageError` if the latest audit in the output folder is still running or was interrupted."""
    state_path = join_path(output, STATE_FILE)
    if exists(spark, state_path) and read_text(spark, state_path) != "complete":
        raise StorageError(
            f"the latest audit in {output} has not finished; run it to its end first"
        )
