"""Rules and rule packs, which bind checks to inputs and to the names they are reported under."""

import re
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, stack, when

from loadproof.errors import RuleError
from loadproof.functions import all_set, any_of, named
from loadproof.operators.findings import (
    COUNTED_FINDINGS_SCHEMA,
    FAIL,
    FINDING_COLUMNS,
    WAIVED,
    Check,
    Verdict,
    filter_failures,
    merge_duplicate_findings,
    explode_copies,
    filter_by_status,
)
from loadproof.operators.joins import lookup_join, union_all
from loadproof.operators.relation_checks import RelationCheck, build_shared_verdicts
from loadproof.operators.row_checks import RowCheck
from loadproof.operators.table import (
    Condition,
    JoinColumns,
    Table,
    normalize_join_columns,
)
from loadproof.operators.table_checks import ManualItem, NotEmpty, placeholder_table
from loadproof.session import map_parallel
from loadproof.sources.staging import Staging
from loadproof.sources.storage import (
    join_path,
    empty_table,
    new_scratch_path,
    write_parquet,
)


@dataclass(frozen=True)
class Parent:
    """A parent input that supplies ``columns`` to a check. Rows with no matching parent are not checked."""

    input: str
    on: JoinColumns
    columns: Sequence[str] = ()

    def attach(self, table: Table, staging: Staging) -> Table:
        """Inner-join the parent's columns to the table. A row fans out if it matches parents with different values."""
        parent = staging[self.input]
        join_columns = normalize_join_columns(self.on)
        join_keys = parent.keys(list(join_columns.values()))
        parent_df = parent.rows.select(
            *named(join_keys), *map(parent.col, self.columns)
        )
        if not parent.is_unique_on(list(join_columns.values())):
            parent_df = parent_df.distinct()
            table = replace(table, unique_ids=False)
        child_df = table.rows.withColumns(table.keys(list(join_columns)))
        return table.with_rows(
            lookup_join(child_df, parent_df, list(join_keys), "inner").drop(*join_keys)
        )


@dataclass(frozen=True)
class Rule:
    """A check applied to one input, reported under an area and a checklist item.

    Attributes:
        input: the input to check; None for a manual item.
        only: a filter condition on the input. Rows that do not match produce no findings.
        parents: inputs to join, in order, before the check.
        record_id: the column that identifies a finding's record, if it is not the input's id.
        distinct: whether to deduplicate the findings.
        logged: False for a side check, whose findings are stored separately from the log and the report.
        waived: whether the client accepts the rule's failures, which then get the status WAIVED.
        waived_when_null: waive failures only for records where any of these columns is null.
    """

    area: str
    checklist: str
    input: str | None
    check: Check
    only: Condition | None = None
    parents: Sequence[Parent] = ()
    record_id: str | None = None
    distinct: bool = False
    logged: bool = True
    waived: bool = False
    waived_when_null: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.area, re.ASCII):
            raise RuleError(
                f"area '{self.area}' names a folder, so it may hold only letters, digits and '_'"
            )
        if self.input is None and not isinstance(self.check, ManualItem):
            raise RuleError("only a manual item can do without an input")
        if self.distinct and self.check.fan_out:
            raise RuleError(
                "a rule cannot both repeat its findings and report them once"
            )
        if self.waived_when_null and not self.check.per_record:
            raise RuleError(
                f"'{self.checklist}' does not judge single records, so no column can waive it"
            )

    def label(self, findings: DataFrame) -> DataFrame:
        """Add the rule's ``area`` and ``checklist`` columns to the findings."""
        return findings.withColumns(
            {"area": lit(self.area), "checklist": lit(self.checklist)}
        )


def make_rule_factory(area: str, input_name: str) -> Callable[..., Rule]:
    """Return a factory for rules that share an area and input: ``rule(checklist, check, **options)``."""
    return lambda checklist, check, **options: Rule(
        area, checklist, input_name, check, **options
    )


@dataclass(frozen=True)
class RulePack:
    """The rules of an audit, with reviewer guidance per checklist item."""

    rules: Sequence[Rule]
    guidance: Mapping[str, str] = field(default_factory=dict)

    @property
    def areas(self) -> list[str]:
        """The distinct areas, in order of first appearance."""
        return list(dict.fromkeys(rule.area for rule in self.rules))

    @property
    def checklists(self) -> list[str]:
        """The distinct checklist items, in order of first appearance."""
        return list(dict.fromkeys(rule.checklist for rule in self.rules))

    def where(self, predicate: Callable[[Rule], bool]) -> Self:
        """Return a pack with only the rules that match ``predicate``, along with their guidance."""
        rules = [rule for rule in self.rules if predicate(rule)]
        checklists = {rule.checklist for rule in rules}
        return replace(
            self,
            rules=rules,
            guidance={k: v for k, v in self.guidance.items() if k in checklists},
        )

    def select(self, *checklists: str) -> Self:
        """Return a pack filtered to the given checklist items."""
        _require_known("checklist", checklists, self.checklists)
        return self.where(lambda rule: rule.checklist in checklists)

    def in_areas(self, *areas: str) -> Self:
        """Return a pack filtered to the given areas."""
        _require_known("area", areas, self.areas)
        return self.where(lambda rule: rule.area in areas)

    def logged(self) -> Self:
        """Return a pack of the rules whose findings are written to the log."""
        return self.where(lambda rule: rule.logged)

    def side_checks(self) -> Self:
        """Return a pack of the rules whose findings are excluded from the log."""
        return self.where(lambda rule: not rule.logged)

    def logging_everything(self) -> Self:
        """Return a pack in which every rule is logged, including side checks."""
        return replace(self, rules=[replace(rule, logged=True) for rule in self.rules])

    def findings(self, staging: Staging, carry: Sequence[str] = ()) -> DataFrame:
        """Return the findings of all rules, each with its occurrence count in ``copies``.

        Columns listed in ``carry`` are passed through from the checked record. They are null if a finding
        does not map to a single record with that column.
        """
        if conflicts := sorted({*FINDING_COLUMNS, "copies"} & set(carry)):
            raise RuleError(
                f"findings have a column '{conflicts[0]}' of their own, so they cannot carry one"
            )
        findings = self._over_scans(
            staging, lambda rules: _evaluate_rules(rules, staging, carry)
        )
        return findings.select(*FINDING_COLUMNS, "copies", *carry)

    def merged_findings(self, staging: Staging) -> DataFrame:
        """Like `findings`, but with duplicate rows merged. Only findings whose ids can repeat are shuffled."""

        def evaluate_and_merge(rules: Sequence[Rule]) -> DataFrame:
            findings = _evaluate_rules(rules, staging)
            return (
                merge_duplicate_findings(findings)
                if _ids_can_repeat(rules[0], staging)
                else findings
            )

        return self._over_scans(staging, evaluate_and_merge).select(
            *FINDING_COLUMNS, "copies"
        )

    def log_rows(
        self, staging: Staging, statuses: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the findings of all rules exploded to one row per copy, optionally filtered by status."""

        def evaluate_and_explode(rules: Sequence[Rule]) -> DataFrame:
            findings = _evaluate_rules(rules, staging)
            if statuses is not None:
                findings = filter_by_status(findings, statuses)
            fan_out_checks = [rule.check for rule in rules if rule.check.fan_out]
            if not fan_out_checks:
                return findings
            return explode_copies(
                findings, spread=any(check.counts_children for check in fan_out_checks)
            )

        return self._over_scans(staging, evaluate_and_explode).select(*FINDING_COLUMNS)

    def flag_failures(self, staging: Staging, input_name: str) -> DataFrame:
        """Return every row of an input with a ``fails`` column that is true if the row fails any rule.

        The input must have unique ids, and all findings must reference those ids. Rules on the input itself
        are evaluated inline into one flag, so it is scanned once and no findings are built. For the remaining
        rules, only the failing ids are joined back.
        """
        table = staging[input_name]
        inline_rules = [
            rule
            for rule in self.rules
            if rule.input == input_name and _has_final_row_verdict(rule)
        ]
        flagged = table.with_rows(table.rows.withColumn("fails", lit(False)))
        # Evaluate row checks first so that their columns can be pruned before the joins.
        for rules in sorted(
            _group_by_scan(inline_rules),
            key=lambda rules: isinstance(rules[0].check, RelationCheck),
        ):
            flagged, verdicts = _build_verdicts(rules, flagged, staging, keep_all=True)
            fails = col("fails") | any_of(
                verdict.status.eqNullSafe(FAIL) for verdict in verdicts
            )
            flagged = flagged.with_rows(flagged.rows.withColumn("fails", fails))
        df = flagged.rows
        if other_rules := [rule for rule in self.rules if rule not in inline_rules]:
            failed_ids = (
                filter_failures(RulePack(other_rules).findings(staging))
                .selectExpr("record_id AS _failed")
                .distinct()
            )
            df = df.join(failed_ids, table.record_id == col("_failed"), "left")
            df = df.withColumn("fails", expr("fails OR _failed IS NOT NULL"))
        return df.select(*table.rows.columns, "fails")

    def require_integer_ids(self, staging: Staging) -> None:
        """Reject any rule whose record id column is not an integer type. No data is read."""
        for rule in self.rules:
            if rule.input:
                (
                    _prepare_input(rule, staging)
                    if rule.record_id
                    else staging[rule.input]
                ).require_integer_id()

    def area_by_area(
        self, spark: SparkSession, build: Callable[[Self], DataFrame]
    ) -> DataFrame:
        """Apply ``build`` to each area's rules, write the results to shared scratch storage and return their union.

        Small concurrent jobs are faster to plan, and to re-optimize as their stages finish, than a single
        plan with a branch for every check.
        """
        scratch_path = new_scratch_path(spark, "areas")

        def write_area(area: str) -> DataFrame:
            df = build(self.in_areas(area))
            write_parquet(df, join_path(scratch_path, area))
            return df

        schema = map_parallel(spark, write_area, self.areas)[0].schema
        return spark.read.schema(schema).parquet(
            *(join_path(scratch_path, area) for area in self.areas)
        )

    def _over_scans(
        self, staging: Staging, build: Callable[[Sequence[Rule]], DataFrame]
    ) -> DataFrame:
        """Build a DataFrame for each group of rules that can share a scan, and union the results."""
        if not self.rules:
            return empty_table(staging.spark, COUNTED_FINDINGS_SCHEMA)
        return union_all(map_parallel(staging.spark, build, _group_by_scan(self.rules)))


def _group_by_scan(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Group the rules that can share a scan: an input's row checks, or its checks on the same relation.

    Each relation gets a separate scan so that only the few columns it needs are shuffled.
    """
    groups: dict[Hashable, list[Rule]] = {}
    for index, rule in enumerate(rules):
        can_share_scan = (
            isinstance(rule.check, RowCheck | RelationCheck) and not rule.parents
        )
        relation = (
            rule.check.relation if isinstance(rule.check, RelationCheck) else None
        )
        groups.setdefault(
            (
                (rule.input, rule.record_id, rule.distinct, relation)
                if can_share_scan
                else index
            ),
            [],
        ).append(rule)
    return list(groups.values())


def _has_final_row_verdict(rule: Rule) -> bool:
    """Return whether the rule yields a per-row verdict with no parent join, id override or waiver."""
    has_modifiers = (
        rule.parents or rule.record_id or rule.waived or rule.waived_when_null
    )
    return isinstance(rule.check, RowCheck | RelationCheck) and not has_modifiers


def _require_known(kind: str, names: Iterable[str], known: Sequence[str]) -> None:
    if unknown := sorted(set(names) - set(known)):
        raise RuleError(f"unknown {kind}: {', '.join(unknown)}")


def _ids_can_repeat(rule: Rule, staging: Staging) -> bool:
    if rule.input is None or rule.distinct:
        return False
    table = staging[rule.input]
    return bool(rule.parents or rule.record_id) or not (
        table.unique_ids or isinstance(rule.check, NotEmpty)
    )


def _prepare_input(rule: Rule, staging: Staging) -> Table:
    """Return the rule's input with its parent columns joined and any ``record_id`` override applied."""
    table = staging[rule.input] if rule.input else placeholder_table(staging.spark)
    for parent in rule.parents:
        table = parent.attach(table, staging)
    return (
        replace(table, id_column=rule.record_id, unique_ids=False)
        if rule.record_id
        else table
    )


def _evaluate_rules(
    rules: Sequence[Rule], staging: Staging, carry: Sequence[str] = ()
) -> DataFrame:
    """Evaluate rules that share a scan, and return their findings with ``copies`` counts."""
    first_rule = rules[0]
    table = _prepare_input(first_rule, staging)
    carry_columns = [name for name in carry if name in table.rows.columns]
    waiver_columns = sorted(
        {name for rule in rules for name in rule.waived_when_null} - set(carry_columns)
    )
    table = replace(table, carry=carry_columns + waiver_columns)

    findings = (
        _evaluate_single_rule(first_rule, table, staging)
        if len(rules) == 1
        else _evaluate_in_one_pass(rules, table, staging)
    )
    if waiver_conditions := [
        _is_waived(rule, table)
        for rule in rules
        if rule.waived or rule.waived_when_null
    ]:
        status = when(
            (col("status") == FAIL) & any_of(waiver_conditions), WAIVED
        ).otherwise(col("status"))
        findings = findings.withColumn("status", status).drop(*waiver_columns)
    return findings.distinct() if first_rule.distinct else findings


def _is_waived(rule: Rule, table: Table) -> Column:
    """Return a condition that matches the findings covered by the rule's waiver."""
    matches_rule = (col("area") == rule.area) & (col("checklist") == rule.checklist)
    if rule.waived:
        return matches_rule
    return (
        matches_rule
        & isnotnull("record_id")
        & ~all_set(map(table.col, rule.waived_when_null))
    )


def _evaluate_single_rule(rule: Rule, table: Table, staging: Staging) -> DataFrame:
    return rule.label(
        rule.check.judge(table.only(rule.only) if rule.only else table, staging)
    )


def _build_verdicts(
    rules: Sequence[Rule], table: Table, staging: Staging, keep_all: bool = False
) -> tuple[Table, list[Verdict]]:
    """For rules that share a scan, return the table with the columns they need and one verdict per rule."""
    checks = [rule.check for rule in rules]
    if isinstance(checks[0], RelationCheck):
        table, verdicts = build_shared_verdicts(checks, table, staging, keep_all)
    else:
        verdicts = [check.verdict(table) for check in checks]
    return table, [
        v.only_where(table.meets(rule.only)) if rule.only else v
        for rule, v in zip(rules, verdicts)
    ]


def _evaluate_in_one_pass(
    rules: Sequence[Rule], table: Table, staging: Staging
) -> DataFrame:
    """Evaluate several rules in a single pass and unpivot their verdicts into findings."""
    table, verdicts = _build_verdicts(rules, table, staging)
    stack_args: list[Column] = []
    for rule, verdict in zip(rules, verdicts):
        stack_args += [lit(rule.area), lit(rule.checklist), *verdict.columns()]
    stacked = stack(lit(len(rules)), *stack_args).alias(
        "area", "checklist", "status", "message", "copies"
    )
    findings = table.rows.select(
        table.record_id.alias("record_id"), stacked, *map(table.col, table.carry)
    )
    return findings.where("status IS NOT NULL")
