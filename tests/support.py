"""Test helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadproof.operators.findings import Check
from loadproof.operators.table import Table


def make_arrow_table(
    ddl: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [r if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in rows],
        schema,
    )


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def make_input_table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]], **options: Any
) -> Table:
    """Build an input table with sequential row ids starting at 0."""
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    return Table(
        "records",
        make_df(spark, f"id bigint, {ddl}", indexed_rows),
        "id",
        unique_ids=True,
        **options,
    )


def write_tables(
    folder: Path, schemas: Mapping[str, str], tables: Mapping[str, Iterable[Any]]
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in schemas.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence[Any]],
    expected: DataFrame | Iterable[Sequence[Any]],
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_hashable,
                collect_rows(data) if isinstance(data, DataFrame) else data,
            )
        )
        for data in (actual, expected)
    )
    missing = list((expected_counts - actual_counts).items())[:5]
    unexpected = list((actual_counts - expected_counts).items())[:5]
    assert (missing, unexpected) == ([], [])


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def collect_verdicts(
    check: Check, table: Table, **inputs: Table
) -> list[tuple[str, str | None]]:
    """Run the check and return each finding's status and message, ordered by record id."""
    return [
        (status, message)
        for _, status, message, _ in sorted(collect_rows(check.judge(table, inputs)))
    ]


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> None:
    columns, expected = run_sql(folder, query)
    assert actual.columns == columns
    assert_rows_equal(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_plan_output_rows(node_name: str, df: DataFrame) -> int:
    """Execute the DataFrame and sum ``numOutputRows`` over plan nodes whose name contains ``node_name``."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node_name in node.nodeName():
            total += node.metrics().apply("numOutputRows").value()
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return total


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def starts_no_job(spark: SparkSession) -> Iterator[None]:
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(job_group) == []


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
