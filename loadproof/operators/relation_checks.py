"""Checks that validate each row against its matching rows in another input.

The other input is always aggregated to one row per key before the join. As a result, hot keys are combined
on the map side, joins never multiply rows, and duplicates are counted rather than generated.
"""

import operator
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, lit

from loadproof.functions import any_of, first_case, named, or_zero
from loadproof.operators.findings import Check, Verdict, fail_when, build_findings
from loadproof.operators.joins import lookup_join
from loadproof.operators.table import (
    Condition,
    Inputs,
    JoinColumns,
    Table,
    normalize_join_columns,
)


def join_aggregates(
    table: Table,
    other: Table,
    on: JoinColumns,
    aggregates: Mapping[str, Column],
    how: str = "left",
    null_as: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Aggregate ``other`` by join key and join the named aggregates to ``table``.

    A null key never matches, unless ``null_as`` gives its column a sentinel value to use on both sides.
    """
    join_columns = normalize_join_columns(on)
    sentinels = [(null_as or {}).get(name) for name in join_columns]
    table_keys = table.keys(list(join_columns), sentinels)
    key_names = list(table_keys)
    aggregated = other.rows.groupBy(
        named(other.keys(list(join_columns.values()), sentinels))
    ).agg(*named(aggregates))
    keyed = table.rows.withColumns(table_keys)
    if table.is_unique_on(list(join_columns)):
        # Neither side has a hot key, so the join can reuse the aggregation's shuffle.
        return keyed.join(aggregated, key_names, how).drop(*key_names)
    return lookup_join(keyed, aggregated, key_names, how).drop(*key_names)


def _at_least_one(count: Column) -> Column:
    return greatest(count, lit(1))


@dataclass(frozen=True)
class RelationCheck(Check):
    """Base class for checks whose verdict is an expression over a row and aggregates of its matches in ``other``."""

    other: str
    on: JoinColumns

    # If true, unmatched rows produce no finding.
    skips_unmatched = False

    @abstractmethod
    def aggregates(self, other: Table) -> list[Column]:
        """Return the aggregate expressions to compute over a row's matches."""

    @abstractmethod
    def verdict(self, table: Table, agg_values: list[Column]) -> Verdict:
        """Build a row's verdict from the values of `aggregates`, which are null for unmatched rows."""

    @property
    def relation(self) -> tuple:
        """A grouping key for checks that match the same rows and can therefore share one aggregation and join."""
        return (
            self.other,
            tuple(normalize_join_columns(self.on).items()),
            tuple(self._null_as().items()),
        )

    def judge(self, table: Table, inputs: Inputs) -> DataFrame:
        joined, (verdict,) = build_shared_verdicts([self], table, inputs)
        return build_findings(joined, verdict)

    def _null_as(self) -> Mapping[str, Any]:
        return {}


def build_shared_verdicts(
    checks: Sequence[RelationCheck],
    table: Table,
    inputs: Inputs,
    keep_all: bool = False,
) -> tuple[Table, list[Verdict]]:
    """Join the aggregates of checks that share a `relation`, and return the joined table and each check's verdict.

    The status is null where a check produces no finding. Rows with no findings are dropped unless ``keep_all`` is set.
    """
    first_check = checks[0]
    other = inputs[checks[0].other]
    # Include the column count to avoid name collisions with earlier joins.
    match_col = f"_matches{len(table.rows.columns)}"
    check_aggs = [
        {f"{match_col}_{i}_{j}": a for j, a in enumerate(c.aggregates(other))}
        for i, c in enumerate(checks)
    ]
    how = (
        "inner"
        if all(check.skips_unmatched for check in checks) and not keep_all
        else "left"
    )
    aggregates = reduce(operator.or_, check_aggs, {match_col: F.count("*")})
    joined = table.with_rows(
        join_aggregates(
            table, other, first_check.on, aggregates, how, first_check._null_as()
        )
    )

    def build_verdict(
        check: RelationCheck, named_aggs: Mapping[str, Column]
    ) -> Verdict:
        verdict = check.verdict(joined, [col(name) for name in named_aggs])
        return (
            verdict.only_where(isnotnull(match_col))
            if check.skips_unmatched
            else verdict
        )

    return joined, list(map(build_verdict, checks, check_aggs))


@dataclass(frozen=True)
class References(RelationCheck):
    """Check referential integrity: the row's key must exist in the input ``other``. A null key fails.

    With ``fan_out``, a row passes once per match. With ``silent_pass``, a pass has no message. With ``having``,
    only the rows of ``other`` in which that column is non-null can match.
    """

    message: str | None = None
    fan_out: bool = False
    silent_pass: bool = False
    having: str | None = field(default=None, kw_only=True)

    default_message = "{columns} matches no row of {other}"

    def aggregates(self, other: Table) -> list[Column]:
        return [F.count(other.col(self.having) if self.having else "*")]

    def verdict(self, table: Table, agg_values: list[Column]) -> Verdict:
        default = self.default_message.format(
            columns=", ".join(normalize_join_columns(self.on)), other=self.other
        )
        verdict = fail_when(
            or_zero(agg_values[0]) == 0, self.message or default, self.silent_pass
        )
        return (
            verdict._replace(copies=_at_least_one(agg_values[0]))
            if self.fan_out
            else verdict
        )


@dataclass(frozen=True)
class ValidCombination(References):
    """Check that the row's combination of codes exists in the input ``other``. Any null code fails."""

    default_message = "This combination of {columns} is not listed in {other}"


@dataclass(frozen=True)
class SentinelLookup(References):
    """A lookup on nullable columns: on both sides, nulls are replaced by the column's value in ``sentinels``."""

    sentinels: Mapping[str, Any] = field(default_factory=dict)

    def _null_as(self) -> Mapping[str, Any]:
        return self.sentinels


@dataclass(frozen=True)
class HasChild(References):
    """Check that the row has at least one child in the input ``other``."""

    counts_children = True
    default_message = "No row of {other} belongs to this {columns}"


@dataclass(frozen=True)
class Role:
    """A required type of child row, and the message to report when a parent has none."""

    when: Condition
    message: str


@dataclass(frozen=True)
class HasChildRoles(RelationCheck):
    """Check that the row has a child in ``other`` for each role; one child may satisfy several roles.

    The first missing role is reported. With ``fan_out``, the finding (pass or fail) is repeated once for
    each combination of one child per satisfied role.
    """

    roles: Sequence[Role]
    fan_out: bool = False

    counts_children = True

    @property
    def count_columns(self) -> list[str]:
        """The name of each role's child count column."""
        return [f"role{i}_count" for i in range(len(self.roles))]

    def role_counts(self, children: Table) -> dict[str, Column]:
        """Return aggregates that count the children in each role. The counts are additive across loads."""
        return dict(zip(self.count_columns, self.aggregates(children)))

    def judge_counts(self, parents: Table) -> DataFrame:
        """Evaluate parents that already have the `role_counts` columns, treating null as zero."""
        return build_findings(
            parents, self.verdict(parents, [col(name) for name in self.count_columns])
        )

    def aggregates(self, other: Table) -> list[Column]:
        return [count_if(other.meets(role.when)) for role in self.roles]

    def verdict(self, table: Table, agg_values: list[Column]) -> Verdict:
        missing_roles = [
            (or_zero(count) == 0, role.message)
            for count, role in zip(agg_values, self.roles)
        ]
        verdict = fail_when(
            any_of(condition for condition, _ in missing_roles),
            first_case(missing_roles),
        )
        return (
            verdict._replace(
                copies=reduce(operator.mul, map(_at_least_one, agg_values))
            )
            if self.fan_out
            else verdict
        )


@dataclass(frozen=True)
class ChildSumEquals(RelationCheck):
    """Check that the row's ``total`` equals the sum of ``part`` over its children in ``other``.

    Rows without children produce no finding. A row passes if its total is null or all its parts are null.
    """

    total: str
    part: str
    message: str | None = None

    skips_unmatched = True

    def aggregates(self, other: Table) -> list[Column]:
        return [F.sum(other.col(self.part))]

    def verdict(self, table: Table, agg_values: list[Column]) -> Verdict:
        message = self.message or f"Sum of {self.part} does not equal {self.total}"
        return fail_when(table.col(self.total) != agg_values[0], message)
