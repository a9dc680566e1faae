"""Helpers for combining conditions, aliasing columns and handling nulls."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, ifnull, isnotnull, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with three-valued OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with three-valued AND."""
    return reduce(operator.and_, conditions)


def all_set(columns: Iterable[Column | str]) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def first_case(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching condition."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def or_zero(column: Column | str) -> Column:
    """Replace null with 0. The TINYINT literal avoids widening a decimal's precision."""
    return ifnull(column, expr("0Y"))
