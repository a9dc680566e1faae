"""Table-level and manual checks, which produce a single finding with no record id."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadproof.errors import RuleError
from loadproof.operators.findings import (
    CHECK,
    FAIL,
    OPEN_STATUSES,
    PASS,
    Check,
    Verdict,
    build_findings,
)
from loadproof.operators.table import Inputs, Table


def placeholder_table(spark: SparkSession) -> Table:
    """Return a table with one row and no columns, for building findings that are not tied to a record."""
    return Table("(none)", spark.range(1, numPartitions=1).select())


def _single_finding(spark: SparkSession, status: str, message: str | None) -> DataFrame:
    return build_findings(
        placeholder_table(spark), Verdict(lit(status), lit(message).cast("string"))
    )


@dataclass(frozen=True)
class NotEmpty(Check):
    """Check that the input has at least one row; otherwise report ``on_empty`` (FAIL or CHECK).

    The check runs eagerly but stops at the first row, avoiding a full scan of large inputs.
    """

    message: str | None = None
    on_empty: str = FAIL
    silent_pass: bool = False

    per_record = False

    def __post_init__(self) -> None:
        if self.on_empty not in OPEN_STATUSES:
            raise RuleError(f"on_empty must be FAIL or CHECK, not '{self.on_empty}'")

    def judge(self, table: Table, inputs: Inputs) -> DataFrame:
        spark = table.rows.sparkSession
        if table.rows.isEmpty():
            return _single_finding(
                spark, self.on_empty, self.message or f"{table.name} is empty"
            )
        return _single_finding(spark, PASS, None if self.silent_pass else PASS)


@dataclass(frozen=True)
class ManualItem(Check):
    """A checklist item that requires manual verification. Its status is always CHECK."""

    message: str

    per_record = False

    def judge(self, table: Table, inputs: Inputs) -> DataFrame:
        return _single_finding(table.rows.sparkSession, CHECK, self.message)
