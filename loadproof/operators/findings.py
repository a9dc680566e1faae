"""Findings, the common output format of all checks.

A finding consists of a record id, a status and a message. Some checks report a record once per matching
row of another table, and these duplicates can far outnumber the input rows. Each finding therefore has a
``copies`` count. Summaries sum the counts; only the stored log expands them into individual rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from loadproof.errors import RuleError
from loadproof.operators.joins import repartition_by_hash
from loadproof.operators.table import Inputs, Table

PASS = "PASS"
FAIL = "FAIL"
CHECK = "CHECK"
WAIVED = "WAIVED"
STATUSES = (PASS, FAIL, CHECK, WAIVED)
OPEN_STATUSES = (FAIL, CHECK)

FINDING_COLUMNS = ("area", "checklist", "record_id", "status", "message")
COUNTED_FINDINGS_SCHEMA = "area string, checklist string, record_id bigint, status string, message string, copies bigint"

COPIES_PER_CHUNK = 65_536


class Verdict(NamedTuple):
    """A row's result expressions. Status and message are independent: a FAIL may say 'PASS', a PASS may have no message."""

    status: Column
    message: Column
    copies: Column | None = None

    def columns(self) -> list[Column]:
        """Return the status, message and copies columns, in that order."""
        return [
            self.status,
            self.message,
            expr("1L") if self.copies is None else self.copies.cast("long"),
        ]

    def only_where(self, condition: Column) -> "Verdict":
        """Restrict the verdict to rows matching the condition. Other rows get a null status, meaning no finding."""
        return self._replace(status=when(condition, self.status))


class Check(ABC):
    """Base class for data quality checks. Checks are plain data objects and are schema-agnostic."""

    fan_out: bool = False
    """Whether a finding can have more than one copy."""

    counts_children: bool = False
    """Whether a single finding's copy count can grow with the size of another table."""

    per_record: bool = True
    """Whether a finding is about one record, rather than a group or the whole input."""

    @abstractmethod
    def judge(self, table: Table, inputs: Inputs) -> DataFrame:
        """Return ``record_id``, ``status``, ``message`` and ``copies`` for ``table``."""


def fail_when(
    condition: Column, message: Column | str, silent_pass: bool = False
) -> Verdict:
    """Build a verdict that fails with the message where ``condition`` is true and passes where it is false or null."""
    return Verdict(
        status=when(condition, FAIL).otherwise(PASS),
        message=when(condition, message).otherwise(None if silent_pass else PASS),
    )


def build_findings(table: Table, verdict: Verdict) -> DataFrame:
    """Return one finding per row, followed by the table's pass-through (``carry``) columns."""
    named_columns = zip(
        [table.record_id, *verdict.columns()],
        ["record_id", "status", "message", "copies"],
    )
    return table.rows.select(
        *(column.alias(name) for column, name in named_columns),
        *map(table.col, table.carry),
    )


def filter_failures(findings: DataFrame) -> DataFrame:
    """Return the findings with status FAIL."""
    return findings.where(col("status") == FAIL)


def filter_by_status(findings: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Return the findings whose status is in ``statuses``."""
    if unknown := sorted(set(statuses) - set(STATUSES)):
        raise RuleError(f"unknown status: {', '.join(unknown)}")
    return findings.where(col("status").isin(list(statuses)))


def ensure_copies_column(findings: DataFrame) -> DataFrame:
    """Add a ``copies`` column of 1 if it is missing, as it is in a stored log."""
    return (
        findings
        if "copies" in findings.columns
        else findings.withColumn("copies", expr("1L"))
    )


def merge_duplicate_findings(findings: DataFrame) -> DataFrame:
    """Merge identical findings into one row, summing their copies."""
    return (
        ensure_copies_column(findings)
        .groupBy(*FINDING_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )


def count_status(status: str) -> Column:
    """Return an aggregate expression that counts findings with the given status, including copies."""
    return F.sum(when(col("status") == status, col("copies")).otherwise(0))


def explode_copies(
    findings: DataFrame, spread: bool = True, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Explode each finding into ``copies`` rows and drop that column.

    Copies are split into chunks first to avoid building large arrays. With ``spread``, the chunks are
    repartitioned so that the copies of a parent with millions of children are generated by many tasks.
    """
    chunks = findings.withColumn(
        "_first", expr(f"explode(sequence(1L, copies, {chunk}L))")
    )
    if spread:
        chunks = repartition_by_hash(chunks, "record_id", "_first")
    exploded = chunks.withColumn(
        "_copy", expr(f"explode(sequence(_first, least(copies, _first + {chunk - 1})))")
    )
    return exploded.drop("copies", "_first", "_copy")
