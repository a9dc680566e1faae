"""The input table for checks: a DataFrame with its record id column and string comparison settings."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from string import Formatter
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, ifnull, lit

from loadproof.errors import RuleError
from loadproof.functions import all_of, fold, fold_literal

Condition = Mapping[str, Any]
"""A mapping from column name to the value or list of values to match: ``{"class_code": ["CON"]}``."""

JoinColumns = str | Sequence[str] | Mapping[str, str]
"""Join keys, as shared column names or a mapping from the checked input's columns to the other input's."""


def normalize_join_columns(on: JoinColumns) -> dict[str, str]:
    """Normalize ``on`` to a mapping from the checked input's join keys to the other input's."""
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


@dataclass(frozen=True)
class Table:
    """A named DataFrame to be checked.

    Attributes:
        id_column: source column for the findings' ``record_id``, which is null if this is unset.
        unique_ids: whether ids are unique and non-null, which lets some checks avoid a shuffle.
        fold_text: whether string comparisons ignore case and trailing spaces.
        carry: passthrough columns copied into each record's findings to avoid joining back to the input.
    """

    name: str
    rows: DataFrame
    id_column: str | None = None
    unique_ids: bool = False
    fold_text: bool = True
    carry: Sequence[str] = ()

    @cached_property
    def _types(self) -> dict[str, str]:
        return dict(self.rows.dtypes)

    @property
    def record_id(self) -> Column:
        """The id of each row, cast to long."""
        self.require_integer_id()
        return (self.col(self.id_column) if self.id_column else lit(None)).cast("long")

    def with_rows(self, df: DataFrame) -> Self:
        """Return a copy of this table backed by ``df``."""
        return replace(self, rows=df)

    def only(self, condition: Condition) -> Self:
        """Return a copy of this table filtered to rows that match the condition."""
        return self.with_rows(self.rows.where(self.meets(condition)))

    def is_unique_on(self, columns: Sequence[str]) -> bool:
        """Return whether the columns are known to form a unique key."""
        return self.unique_ids and self.id_column in columns

    def require(self, name: str) -> None:
        """Raise ``RuleError`` if the column is not in the schema."""
        if name not in self._types:
            raise RuleError(f"input '{self.name}' has no column '{name}'")

    def require_integer_id(self) -> None:
        """Raise ``RuleError`` if the id column is not an integer type that fits in ``record_id``."""
        if self.id_column:
            self.require(self.id_column)
            dtype = self._types[self.id_column]
            if not re.fullmatch(
                r"(tiny|small|big)?int|decimal\((\d|1[0-8]),0\)", dtype
            ):
                raise RuleError(
                    f"the id '{self.id_column}' of input '{self.name}' is {dtype}, not an integer"
                )

    def col(self, name: str) -> Column:
        """Return the raw column, without normalization."""
        self.require(name)
        return F.col("`" + name.replace("`", "``") + "`")

    def key(self, name: str, null_default: Any = None) -> Column:
        """Return the column normalized for comparison, replacing nulls with ``null_default`` if given."""
        value = self.col(name)
        if null_default is not None:
            value = ifnull(value, lit(null_default).cast(self._types[name]))
        return fold(value) if self._folds(name) else value

    def keys(
        self, names: Sequence[str], null_defaults: Sequence[Any] | None = None
    ) -> dict[str, Column]:
        """Return normalized keys under positional aliases, so that two inputs share join key names."""
        fill_values = null_defaults or [None] * len(names)
        return {
            f"_key{i}": self.key(name, fill_values[i]) for i, name in enumerate(names)
        }

    def meets(self, condition: Condition) -> Column:
        """Build a predicate for the condition, which can evaluate to null under SQL three-valued logic."""
        return all_of(
            self.key(name).isin(self._literals(name, values))
            for name, values in condition.items()
        )

    def render(
        self, template: str, null_text: Mapping[str, str] | None = None
    ) -> Column:
        """Fill the ``{column}`` placeholders of a message template with raw column values.

        Nulls render as empty strings unless ``null_text`` provides a replacement for the column.
        """
        parts = []
        for text, name, _, _ in Formatter().parse(template):
            parts.append(lit(text))
            if name is not None:
                parts.append(
                    ifnull(
                        self.col(name).cast("string"),
                        lit((null_text or {}).get(name, "")),
                    )
                )
        return concat(*parts)

    def _folds(self, name: str) -> bool:
        return self.fold_text and self._types[name] == "string"

    def _literals(self, name: str, values: Any) -> list[Any]:
        value_list = list(values) if isinstance(values, list | tuple) else [values]
        return (
            [fold_literal(str(value)) for value in value_list]
            if self._folds(name)
            else value_list
        )


Inputs = Mapping[str, Table]
"""An audit's input tables, keyed by name."""
