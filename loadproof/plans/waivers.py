"""Waivers for failures that a client's configuration accepts. Matching findings get the status WAIVED."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame

from loadproof.operators.findings import (
    FAIL,
    PASS,
    WAIVED,
    count_status,
    ensure_copies_column,
)
from loadproof.plans.rule_file import from_options, read_toml
from loadproof.plans.rules import Rule, RulePack

# Sections allowed in a client's config file.
CLIENT_SECTIONS = {"waivers", "defaults"}


@dataclass(frozen=True)
class Waiver:
    """Waives a checklist item's failures, optionally only for records where the ``when_null`` column is null."""

    checklist: str
    when_null: str | None = None


def read_waivers(path: str | Path) -> list[Waiver]:
    """Read the ``[[waivers]]`` entries from a client's TOML config file."""
    return [
        from_options(Waiver, entry)
        for entry in read_toml(path, CLIENT_SECTIONS).get("waivers", [])
    ]


def apply_waivers(pack: RulePack, waivers: Sequence[Waiver]) -> RulePack:
    """Return the pack with the waivers applied. A waiver for an unknown checklist item raises `RuleError`."""
    waived_checklists = pack.select(
        *(waiver.checklist for waiver in waivers)
    ).checklists

    def waive_rule(rule: Rule) -> Rule:
        columns = [
            waiver.when_null for waiver in waivers if waiver.checklist == rule.checklist
        ]
        if None in columns:
            return replace(rule, waived=True)
        return replace(rule, waived_when_null=[*rule.waived_when_null, *columns])

    return replace(
        pack,
        rules=[
            waive_rule(rule) if rule.checklist in waived_checklists else rule
            for rule in pack.rules
        ],
    )


def count_waivers(findings: DataFrame) -> DataFrame:
    """Count the passed, waived and failed findings per area and checklist item."""
    grouped = ensure_copies_column(findings).groupBy("area", "checklist")
    return grouped.agg(
        count_status(PASS).alias("passed_count"),
        count_status(WAIVED).alias("waived_count"),
        count_status(FAIL).alias("failed_count"),
    )
