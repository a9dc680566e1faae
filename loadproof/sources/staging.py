"""Map the tables in a staging area to the named inputs of an audit."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import Any, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadproof.errors import RuleError, StagingError, StorageError
from loadproof.functions import or_zero
from loadproof.operators.joins import union_all
from loadproof.operators.table import Condition, Table
from loadproof.session import map_parallel
from loadproof.sources.storage import (
    join_path,
    empty_table,
    paths_overlap,
    qualify_path,
    get_version_token,
    write_table,
)

Sources = Mapping[str, str | DataFrame]


@dataclass(frozen=True)
class Input:
    """Specification for deriving an input from a staging table.

    Attributes:
        id_column: The column that identifies a record.
        unique_ids: Whether the ID can be assumed to be unique and non-null.
        where: Filter that selects this input's rows from a table shared by several inputs.
        elements: An array column to explode into one row per non-null element. Struct fields become columns
            and scalar values become ``id_column``. Each row includes its parent row's ``parent_column``.
        read_as: Types to cast columns to. Values that cannot be cast become null.
    """

    table: str
    id_column: str | None = None
    unique_ids: bool = False
    where: Condition | None = None
    elements: str | None = None
    parent_column: str | None = None
    read_as: Mapping[str, str] = field(default_factory=dict)

    def draw(self, source: Table) -> DataFrame:
        """Return the input's rows by filtering, exploding and casting the source table as configured."""
        df = source.rows.where(source.meets(self.where)) if self.where else source.rows
        if self.elements:
            parent_cols = [source.col(self.parent_column)] if self.parent_column else []
            exploded_df = df.select(
                *parent_cols, explode(source.col(self.elements)).alias("_element")
            )
            is_struct = isinstance(exploded_df.schema["_element"].dataType, StructType)
            element_expr = (
                "_element.*"
                if is_struct
                else col("_element").alias(self.id_column or self.elements)
            )
            df = exploded_df.where("_element IS NOT NULL").select(
                *parent_cols, element_expr
            )
        if self.read_as:
            input_table = source.with_rows(df)
            df = df.withColumns(
                {
                    name: input_table.col(name).try_cast(dtype)
                    for name, dtype in self.read_as.items()
                }
            )
        return df

    def row_count(self, source: Table) -> Column:
        """Return an aggregate expression over the source table that counts the input's rows."""
        count = (
            array_size(array_compact(source.col(self.elements)))
            if self.elements
            else lit(1)
        )
        return or_zero(
            F.sum(when(source.meets(self.where), count) if self.where else count)
        )


@dataclass(frozen=True)
class Layout:
    """The table schemas and input definitions of a staging area.

    Attributes:
        schemas: The declared schema of each table, as DDL. Undeclared columns are not read.
        inputs: The inputs that rules can reference.
        listed_rows: Rows of small lookup tables defined inline with the rules rather than read from storage.
    """

    schemas: Mapping[str, str]
    inputs: Mapping[str, Input]
    listed_rows: Mapping[str, Sequence[Sequence[Any]]] = field(default_factory=dict)


def table_location(folder: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory within a staging folder."""
    return join_path(folder, f"{table}.parquet")


class Staging(Mapping[str, Table]):
    """A staging area that maps names to inputs and exposes the underlying tables through `table`.

    Tables are opened lazily and validated against their declared schemas on first access.

    Args:
        folder: Directory containing each table as ``<name>.parquet``.
        sources: Per-table overrides, each a path or a DataFrame such as a catalog table.
        absent: Tables missing from this load. They are read as empty.
        fold_text: Whether string comparisons ignore case and trailing spaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        folder: str | None = None,
        *,
        sources: Sources | None = None,
        absent: Collection[str] = (),
        fold_text: bool = True,
    ) -> None:
        if unknown_tables := {*(sources or {}), *absent} - set(layout.schemas):
            raise StagingError(
                f"the layout has no table {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self.layout = layout
        self.fold_text = fold_text
        default_sources = (
            {name: table_location(folder, name) for name in layout.schemas}
            if folder
            else {}
        )
        self._sources = default_sources | dict(sources or {})
        self._absent = frozenset(absent)
        self._tables: dict[str, DataFrame] = {}
        self._inputs: dict[str, Table] = {}
        self._locks = {name: Lock() for name in layout.schemas}

    def __iter__(self) -> Iterator[str]:
        return iter(self.layout.inputs)

    def __len__(self) -> int:
        return len(self.layout.inputs)

    def __contains__(self, name: object) -> bool:
        return name in self.layout.inputs

    def __getitem__(self, name: str) -> Table:
        if name not in self:
            raise RuleError(
                f"there is no input '{name}'; the inputs are {', '.join(self)}"
            )
        if name not in self._inputs:
            spec = self.layout.inputs[name]
            df = spec.draw(self._stored(spec.table))
            self._inputs[name] = Table(
                name, df, spec.id_column, spec.unique_ids, self.fold_text
            )
        return self._inputs[name]

    def table(self, name: str) -> DataFrame:
        """Return the named table with its declared schema."""
        if name not in self.layout.schemas:
            raise RuleError(
                f"there is no table '{name}'; the tables are {', '.join(self.layout.schemas)}"
            )
        with self._locks[name]:
            if name not in self._tables:
                self._tables[name] = self._open(name)
            return self._tables[name]

    def validate(self) -> Self:
        """Open every table to fail fast on missing tables, missing columns or type mismatches."""
        map_parallel(self.spark, self.table, self.layout.schemas)
        return self

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` for each ``input_name``, scanning each table once."""

        def count_input_rows(table_name: str) -> DataFrame:
            source = self._stored(table_name)
            specs = {
                name: spec
                for name, spec in self.layout.inputs.items()
                if spec.table == table_name
            }
            counts_df = source.rows.agg(
                *(spec.row_count(source).alias(name) for name, spec in specs.items())
            )
            return counts_df.unpivot([], list(specs), "input_name", "row_count")

        table_names = dict.fromkeys(spec.table for spec in self.layout.inputs.values())
        return union_all(map_parallel(self.spark, count_input_rows, table_names))

    def replacing(self, **sources: str | DataFrame) -> Self:
        """Return a copy of this staging area with the given table sources overridden."""
        return self._variant(
            self._sources | sources, self._absent - set(sources), changed=sources
        )

    def without(self, *tables: str) -> Self:
        """Return a copy of this staging area with the given tables marked as absent."""
        return self._variant(self._sources, self._absent | set(tables), changed=tables)

    def write_copy(self, name: str, df: DataFrame, folder: str) -> DataFrame:
        """Write a DataFrame as table ``name`` in another staging folder and read it back."""
        location = table_location(folder, name)
        self.require_apart(location)
        return write_table(df, location)

    def write_copies(self, tables: Mapping[str, DataFrame], folder: str) -> Self:
        """Call `write_copy` for each table and return a staging area with the copies as their sources."""
        map_parallel(
            self.spark, lambda name: self.write_copy(name, tables[name], folder), tables
        )
        return self.replacing(**{name: table_location(folder, name) for name in tables})

    def require_apart(self, location: str) -> None:
        """Raise `StorageError` if the output location overlaps the path of a staging table."""
        target = qualify_path(self.spark, location)
        for name, source in self._qualified_sources.items():
            if paths_overlap(source, target):
                raise StorageError(
                    f"writing to {location} would change the staging table '{name}'"
                )

    def version(self) -> str | None:
        """Return a token that changes when a table is reloaded, or None if any source is a DataFrame."""
        stored_sources = [
            source
            for name, source in sorted(self._sources.items())
            if self._is_stored(name)
        ]
        if any(isinstance(source, DataFrame) for source in stored_sources):
            return None
        return repr(
            [
                self.layout,
                self.fold_text,
                [get_version_token(self.spark, source) for source in stored_sources],
            ]
        )

    @cached_property
    def _qualified_sources(self) -> dict[str, str]:
        paths = {
            name: source
            for name, source in self._sources.items()
            if not isinstance(source, DataFrame)
        }
        return {
            name: qualify_path(self.spark, source) for name, source in paths.items()
        }

    def _variant(
        self, sources: Sources, absent: Collection[str], changed: Collection[str]
    ) -> Self:
        variant = type(self)(
            self.spark,
            self.layout,
            sources=sources,
            absent=absent,
            fold_text=self.fold_text,
        )
        variant._tables = {
            name: df for name, df in self._tables.items() if name not in changed
        }
        return variant

    def _stored(self, name: str) -> Table:
        return Table(name, self.table(name), fold_text=self.fold_text)

    def _is_stored(self, name: str) -> bool:
        return name not in self._absent and name not in self.layout.listed_rows

    def _open(self, name: str) -> DataFrame:
        expected_schema = StructType.fromDDL(self.layout.schemas[name])
        if name in self._absent:
            return empty_table(self.spark, expected_schema)
        if name in self.layout.listed_rows:
            return _build_literal_table(
                self.spark, expected_schema, self.layout.listed_rows[name]
            )
        if name not in self._sources:
            raise StagingError(f"staging table '{name}' has no location")
        source = self._sources[name]
        if isinstance(source, DataFrame):
            _validate_schema(name, expected_schema, source.schema)
            return source.to(expected_schema)
        try:
            actual_schema = self.spark.read.parquet(source).schema
        except AnalysisException as error:
            raise StagingError(
                f"staging table '{name}' is missing: no Parquet data at {source}"
            ) from error
        _validate_schema(name, expected_schema, actual_schema)
        return self.spark.read.schema(expected_schema).parquet(source)


def _build_literal_table(
    spark: SparkSession, schema: StructType, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Build a DataFrame of literals. Unlike a parallelized list, it has a known size, so Spark can broadcast it."""
    if not rows:
        return empty_table(spark, schema)
    literals = [struct(*map(lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*literals)))


def _validate_schema(table: str, expected: StructType, actual: StructType) -> None:
    if mismatches := list(_find_schema_mismatches(expected, actual)):
        raise StagingError(
            f"staging table '{table}' does not fit its schema: {'; '.join(mismatches)}"
        )


def _find_schema_mismatches(
    expected: DataType, actual: DataType, path: str = ""
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {column.name.lower(): column.dataType for column in actual}
        for column in expected:
            name = f"{path}.{column.name}" if path else column.name
            if column.name.lower() in actual_types:
                yield from _find_schema_mismatches(
                    column.dataType, actual_types[column.name.lower()], name
                )
            else:
                yield f"column '{name}' is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            expected.elementType, actual.elementType, path
        )
    # Accept either timestamp type, since the one inferred from Parquet depends on session settings.
    elif expected != actual and {type(expected), type(actual)} != {
        TimestampType,
        TimestampNTZType,
    }:
        yield f"column '{path}' is {actual.simpleString()}, not {expected.simpleString()}"
