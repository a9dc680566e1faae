"""Load a client's table definitions and rules from a TOML file.

A rule file declares tables and lists rules. Each rule names an operator; its other keys are the fields
of `Rule` and of that operator's class::

    [tables.orders]
    columns = "o_orderkey bigint, o_custkey bigint"
    id_column = "o_orderkey"
    unique_ids = true

    [[rules]]
    checklist = "order_customer"
    input = "orders"
    operator = "references"
    other = "customer"
    on = { o_custkey = "c_custkey" }
"""

import dataclasses
import tomllib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from typing import Any, TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from loadproof.errors import RuleError
from loadproof.operators import (
    duplicates,
    links,
    reconcile,
    relation_checks,
    row_checks,
    table_checks,
)
from loadproof.operators.findings import Check
from loadproof.plans.rules import Parent, Rule, RulePack
from loadproof.session import map_parallel
from loadproof.sources.staging import Input, Layout, Staging

Built = TypeVar("Built")

OPERATORS: dict[str, type[Check]] = {
    "not_empty": table_checks.NotEmpty,
    "manual_item": table_checks.ManualItem,
    "required": row_checks.Required,
    "required_all": row_checks.RequiredAll,
    "required_tiered": row_checks.RequiredTiered,
    "populated_iff": row_checks.PopulatedIff,
    "required_unless": row_checks.RequiredUnless,
    "ordered_pairs": row_checks.OrderedPairs,
    "sum_at_most": row_checks.SumAtMost,
    "fixed_digits": row_checks.FixedDigits,
    "forbidden_pairs": row_checks.ForbiddenPairs,
    "has_element": row_checks.HasElement,
    "references": relation_checks.References,
    "valid_combination": relation_checks.ValidCombination,
    "sentinel_lookup": relation_checks.SentinelLookup,
    "has_child": relation_checks.HasChild,
    "has_child_roles": relation_checks.HasChildRoles,
    "child_sum_equals": relation_checks.ChildSumEquals,
    "no_duplicates": duplicates.NoDuplicates,
    "reconcile": reconcile.Reconcile,
    "reciprocal": links.Reciprocal,
}

# Options that hold a list of nested entries, mapped to the dataclass of those entries.
_LIST_OPTIONS = {
    "bans": row_checks.Ban,
    "roles": relation_checks.Role,
    "compare": reconcile.Comparison,
    "parents": Parent,
}
_RULE_OPTIONS = [
    option.name for option in dataclasses.fields(Rule) if option.name != "check"
]


def read_toml(path: str | Path, allowed_sections: set[str]) -> dict[str, Any]:
    """Read a TOML config file, rejecting unknown sections. Floats are parsed as `Decimal` to keep them exact."""
    try:
        config = tomllib.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise RuleError(f"cannot read {path}: {error}") from error
    if unknown := sorted(set(config) - allowed_sections):
        raise RuleError(f"{path} has an unknown section: {', '.join(unknown)}")
    return config


def from_options(cls: type[Built], options: Mapping[str, Any]) -> Built:
    """Build a dataclass from a config entry, raising `RuleError` for unknown, missing or empty options."""
    fields = dataclasses.fields(cls)
    required = {
        f.name for f in fields if f.default is f.default_factory is dataclasses.MISSING
    }
    if unknown := sorted(set(options) - {f.name for f in fields}):
        raise RuleError(f"unknown option: {', '.join(unknown)}")
    if missing := sorted(required - set(options)):
        raise RuleError(f"missing option: {', '.join(missing)}")
    if empty := sorted(name for name in required if options[name] in ("", [], {})):
        raise RuleError(f"option '{empty[0]}' is empty")
    list_options = {
        name: [from_options(entry_cls, entry) for entry in options[name]]
        for name, entry_cls in _LIST_OPTIONS.items()
        if name in options
    }
    return cls(**{**options, **list_options})


def read_rule_file(path: str | Path) -> tuple[Layout, RulePack]:
    """Parse a rule file into a table layout and a rule pack, rejecting unknown operators and options."""
    config = read_toml(path, {"tables", "rules", "guidance"})
    rules = [_parse_rule(entry) for entry in config.get("rules", [])]
    return _parse_layout(config.get("tables", {})), RulePack(
        rules, config.get("guidance", {})
    )


def validate_rules(spark: SparkSession, layout: Layout, pack: RulePack) -> None:
    """Raise `RuleError` if a rule references an unknown table or column, or a column of an incompatible type.

    Each rule is analyzed against empty tables with the declared schemas, so no data is read.
    """
    empty_staging = Staging(spark, layout, absent=layout.schemas)

    def validate_rule(rule: Rule) -> None:
        with _error_context(f"rule '{rule.checklist}'"):
            RulePack([rule]).findings(empty_staging)

    map_parallel(spark, validate_rule, pack.rules)


@contextmanager
def _error_context(entry: str) -> Iterator[None]:
    """Re-raise errors as a `RuleError` naming the config entry, including built-in errors from malformed options."""
    try:
        yield
    except (
        RuleError,
        AnalysisException,
        AttributeError,
        TypeError,
        ValueError,
    ) as error:
        raise RuleError(f"{entry}: {str(error).splitlines()[0]}") from error


def _parse_layout(tables: Mapping[str, Mapping[str, Any]]) -> Layout:
    schemas, inputs, inline_rows = {}, {}, {}
    for name, entry in tables.items():
        options = dict(entry)
        with _error_context(f"table '{name}'"):
            if "columns" in options:
                schemas[name] = options.pop("columns")
            elif "columns" not in tables.get(options.get("table"), {}):
                raise RuleError(
                    "give its 'columns', or the declared 'table' that it is drawn from"
                )
            if "rows" in options:
                inline_rows[name] = options.pop("rows")
            inputs[name] = from_options(Input, {"table": name} | options)
    return Layout(schemas, inputs, inline_rows)


def _parse_rule(entry: Mapping[str, Any]) -> Rule:
    options = dict(entry)
    with _error_context(f"rule '{options.get('checklist')}'"):
        operator = options.pop("operator", None)
        if operator not in OPERATORS:
            raise RuleError(
                f"unknown operator '{operator}'; the operators are {', '.join(OPERATORS)}"
            )
        rule_options = {
            name: options.pop(name) for name in _RULE_OPTIONS if name in options
        }
        defaults = {"input": None, "area": rule_options.get("input", "general")}
        return from_options(
            Rule,
            defaults
            | rule_options
            | {"check": from_options(OPERATORS[operator], options)},
        )
