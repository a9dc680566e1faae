"""Spark session configuration and helpers for submitting independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8

# Applied unless already set by spark-submit or the cluster defaults.
RECOMMENDED_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions. The thresholds are low because
    # the rows of a hot key are narrow and similar, so even very many of them compress into a modest partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Base broadcast join decisions on a table's in-memory size rather than its compressed Parquet size.
    "spark.sql.sources.fileCompressionFactor": "4",
    # ICU takes seconds to load on each executor, and the JVM's built-in case mapping is sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Streaming queries keep one state row per key for an entire load, which may not fit in the JVM heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    # Recording a Python call site for every expression doubles the time to build a rule pack.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One audit overflows the default codegen cache of 100 classes, so the next audit would get no cache hits.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the startup and recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("loadproof").config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in RECOMMENDED_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, RECOMMENDED_SETTINGS[key])
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = settings.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def map_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently.

    Results preserve the order of ``items``. Threads inherit the caller's job group and scheduler pool.
    """
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_parallel(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument callables concurrently using `map_parallel`."""
    return map_parallel(spark, lambda action: action(), actions)
