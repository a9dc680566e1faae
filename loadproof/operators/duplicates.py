"""Duplicate row detection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from loadproof.operators.findings import Check, fail_when, build_findings
from loadproof.operators.joins import lookup_join
from loadproof.operators.table import Inputs, Table


@dataclass(frozen=True)
class NoDuplicates(Check):
    """Check that rows are unique on ``columns``, reporting one finding per group under the group's lowest id.

    Groups with more than one row fail. Nulls compare equal to each other and to the column's value in ``sentinels``.
    Groups are aggregated rather than ranked in a window, so a skewed key never sends all its rows to one task.
    """

    columns: Sequence[str]
    message: str | None = None
    sentinels: Mapping[str, Any] = field(default_factory=dict)

    per_record = False

    def groups(self, table: Table) -> DataFrame:
        """Return ``lowest_id``, ``highest_id`` and ``row_count`` per ``group`` of a batch or streaming table."""
        return table.rows.groupBy(self._group(table)).agg(
            F.min(table.record_id).alias("lowest_id"),
            F.max(table.record_id).alias("highest_id"),
            count("*").alias("row_count"),
        )

    def surplus(self, table: Table) -> DataFrame:
        """Return the ``record_id`` of every row except the lowest in its group, with that lowest id as ``kept_id``."""
        duplicate_groups = (
            self.groups(table)
            .where("row_count > 1")
            .select("group", col("lowest_id").alias("kept_id"))
        )
        members = table.rows.select(
            self._group(table), table.record_id.alias("record_id")
        )
        return (
            lookup_join(members, duplicate_groups, "group", "inner")
            .where("record_id != kept_id")
            .drop("group")
        )

    def judge(self, table: Table, inputs: Inputs) -> DataFrame:
        message = self.message or f"Several rows share {', '.join(self.columns)}"
        groups = Table(table.name, self.groups(table), id_column="lowest_id")
        return build_findings(groups, fail_when(col("row_count") > 1, message))

    def _group(self, table: Table) -> Column:
        return struct(
            *(table.key(name, self.sentinels.get(name)) for name in self.columns)
        ).alias("group")
