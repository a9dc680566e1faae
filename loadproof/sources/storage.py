"""Path and table I/O utilities for the cluster's shared file system.

A location is a path or URI on any file system that Spark is configured to access.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadproof.errors import StorageError

SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def join_path(location: str, *parts: str) -> str:
    """Append path segments to a base location."""
    return "/".join([str(location).rstrip("/"), *parts])


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new location under ``spark.checkpoint.dir``, which all executors reach and which outlives them.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadproof-"))
        checkpoint_dir = sc.getCheckpointDir()
    return join_path(
        checkpoint_dir, f"loadproof-{sc.applicationId}", f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a directory at `new_scratch_path` and delete it on exit. Results must not depend on its files."""
    folder = new_scratch_path(spark, purpose)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def write_parquet(
    rows: DataFrame, location: str, options: Mapping[str, str] | None = None
) -> None:
    """Write a DataFrame as Parquet in overwrite mode, adding a ``_SUCCESS`` marker on commit."""
    rows.write.options(**options or {}).option(MARK_SUCCESS_KEY, "true").parquet(
        location, mode="overwrite"
    )


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame with `write_parquet` and read it back."""
    write_parquet(rows, location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing to shared storage, so the result is computed once and survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .limit(0)
    )


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, since PySpark has no file system API."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_committed_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the names of the subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(
        spark, join_path(location, "*", SUCCESS_MARKER)
    )
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    ]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def get_version_token(spark: SparkSession, location: str) -> str:
    """Return a token that changes when the file or directory is rewritten."""
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    summary = file_system.getContentSummary(path)
    return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI that resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def paths_overlap(first: str, second: str) -> bool:
    """Return whether two URIs from `qualify_path` are equal or one is nested under the other."""
    first_path = PurePosixPath(first)
    second_path = PurePosixPath(second)
    return first_path.is_relative_to(second_path) or second_path.is_relative_to(
        first_path
    )
