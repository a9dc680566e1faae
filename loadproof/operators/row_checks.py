"""Row-level checks that validate each row independently. All row checks on an input share a single scan."""

import operator
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, greatest, isnull, lit

from loadproof.functions import any_of, first_case, is_digits, or_zero, strung_together
from loadproof.operators.findings import (
    CHECK,
    FAIL,
    PASS,
    Check,
    Verdict,
    fail_when,
    build_findings,
)
from loadproof.operators.table import Condition, Inputs, Table

RequiredColumns = Sequence[str] | Mapping[str, str]
"""Column names, or a mapping from column name to the message fragment reported when it is null."""


def missing_value_messages(**labels: str) -> dict[str, str]:
    """Build the default missing-value message fragment for each column from its label."""
    return {column: f"{label} is missing; " for column, label in labels.items()}


def _null_cases(table: Table, columns: RequiredColumns) -> list[tuple[Column, str]]:
    fragments = (
        columns
        if isinstance(columns, Mapping)
        else missing_value_messages(**{c: c for c in columns})
    )
    return [(isnull(table.col(name)), fragment) for name, fragment in fragments.items()]


def _any_case_matches(cases: Sequence[tuple[Column, Column | str]]) -> Column:
    return any_of(condition for condition, _ in cases)


def _fail_on_first(cases: Sequence[tuple[Column, Column | str]]) -> Verdict:
    return Verdict(
        F.when(_any_case_matches(cases), FAIL).otherwise(PASS), first_case(cases, PASS)
    )


class RowCheck(Check):
    """Base class for checks evaluated as a column expression over a single row."""

    @abstractmethod
    def verdict(self, table: Table) -> Verdict:
        """Return the expressions for each row's status and message."""

    def judge(self, table: Table, inputs: Inputs) -> DataFrame:
        return build_findings(table, self.verdict(table))


@dataclass(frozen=True)
class Required(RowCheck):
    """Check that a column is not null. Empty strings pass."""

    column: str
    message: str | None = None

    def verdict(self, table: Table) -> Verdict:
        return fail_when(
            isnull(table.col(self.column)), self.message or f"{self.column} is missing"
        )


@dataclass(frozen=True)
class RequiredAll(RowCheck):
    """Check that none of the columns is null. The message lists every null column."""

    columns: RequiredColumns

    def verdict(self, table: Table) -> Verdict:
        null_cases = _null_cases(table, self.columns)
        return fail_when(_any_case_matches(null_cases), strung_together(null_cases))


@dataclass(frozen=True)
class RequiredTiered(RowCheck):
    """Fail rows with a null in ``required``; mark rows with nulls only in ``expected`` as CHECK for review.

    The message lists the null columns of both tiers, prefixed with ``check_prefix`` if the status is CHECK.
    """

    required: RequiredColumns
    expected: RequiredColumns
    check_prefix: str = "Please confirm: "

    def verdict(self, table: Table) -> Verdict:
        required_cases = _null_cases(table, self.required)
        expected_cases = _null_cases(table, self.expected)
        missing_required = _any_case_matches(required_cases)
        missing_expected = _any_case_matches(expected_cases)
        message = strung_together(
            [(~missing_required, self.check_prefix), *required_cases, *expected_cases]
        )
        return Verdict(
            status=first_case(
                [(missing_required, FAIL), (missing_expected, CHECK)], PASS
            ),
            message=F.when(missing_required | missing_expected, message).otherwise(
                PASS
            ),
        )


@dataclass(frozen=True)
class PopulatedIff(RowCheck):
    """Check that a column is non-null if and only if ``when`` is true. Rows where ``when`` is null also fail."""

    column: str
    when: Condition
    missing_message: str | None = None
    unexpected_message: str | None = None
    undecided_message: str | None = None

    def verdict(self, table: Table) -> Verdict:
        is_required = table.meets(self.when)
        is_null = isnull(table.col(self.column))
        return _fail_on_first(
            [
                (
                    isnull(is_required),
                    self.undecided_message or f"{' or '.join(self.when)} is missing",
                ),
                (
                    is_required & is_null,
                    self.missing_message or f"{self.column} is missing",
                ),
                (
                    ~(is_required | is_null),
                    self.unexpected_message or f"{self.column} should not be set",
                ),
            ]
        )


@dataclass(frozen=True)
class RequiredUnless(RowCheck):
    """Check that a column is not null, except where ``unless`` evaluates to true or null."""

    column: str
    unless: Condition
    message: str | None = None

    def verdict(self, table: Table) -> Verdict:
        is_invalid = isnull(table.col(self.column)) & ~table.meets(self.unless)
        return fail_when(is_invalid, self.message or f"{self.column} is missing")


@dataclass(frozen=True)
class OrderedPairs(RowCheck):
    """Check that the first column of each pair does not exceed the second, treating nulls as 0.

    Only the first violating pair is reported. Columns are named by their ``labels`` where provided.
    """

    pairs: Sequence[Sequence[str]]
    labels: Mapping[str, str] | None = None

    def verdict(self, table: Table) -> Verdict:
        return _fail_on_first(
            [
                self._case(table, lower_col, upper_col)
                for lower_col, upper_col in self.pairs
            ]
        )

    def _case(self, table: Table, lower_col: str, upper_col: str) -> tuple[Column, str]:
        labels = self.labels or {}
        message = f"{labels.get(lower_col, lower_col)} is greater than {labels.get(upper_col, upper_col)}"
        return or_zero(table.col(lower_col)) > or_zero(table.col(upper_col)), message


@dataclass(frozen=True)
class SumAtMost(RowCheck):
    """Check that the columns sum to at most ``cap``, treating nulls as 0. Decimals are compared exactly."""

    columns: Sequence[str]
    cap: int | float | Decimal
    message: str | None = None

    def verdict(self, table: Table) -> Verdict:
        total = reduce(
            operator.add, (or_zero(table.col(name)) for name in self.columns)
        )
        message = self.message or f"{' + '.join(self.columns)} exceeds {self.cap}"
        return fail_when(total > lit(Decimal(str(self.cap))), message)


@dataclass(frozen=True)
class FixedDigits(RowCheck):
    """Check that a string is exactly ``digits`` ASCII digits, ignoring trailing spaces. Nulls pass."""

    column: str
    digits: int
    message: str | None = None

    def verdict(self, table: Table) -> Verdict:
        message = self.message or f"{self.column} is not exactly {self.digits} digits"
        return fail_when(~is_digits(table.col(self.column), self.digits), message)


@dataclass(frozen=True)
class Ban:
    """A forbidden combination of values. The message may include row values via ``{column}`` placeholders."""

    when: Condition
    message: str


@dataclass(frozen=True)
class ForbiddenPairs(RowCheck):
    """Check that a row matches no forbidden combination. The first match is reported; nulls pass."""

    bans: Sequence[Ban]

    def verdict(self, table: Table) -> Verdict:
        return _fail_on_first(
            [(table.meets(ban.when), table.render(ban.message)) for ban in self.bans]
        )


@dataclass(frozen=True)
class HasElement(RowCheck):
    """Check that an array column of nested child records has at least one non-null element.

    With ``field``, only elements where that field is non-null count. With ``fan_out``, a passing row
    produces one PASS finding per qualifying element.
    """

    column: str
    message: str | None = None
    field: str | None = None
    fan_out: bool = False

    def verdict(self, table: Table) -> Verdict:
        elements = table.col(self.column)
        values = elements.getField(self.field) if self.field else elements
        count = or_zero(array_size(array_compact(values)))
        verdict = fail_when(count == 0, self.message or f"{self.column} is empty")
        return (
            verdict._replace(copies=greatest(count, lit(1)))
            if self.fan_out
            else verdict
        )
