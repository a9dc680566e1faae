"""Read and write CSV files that round-trip losslessly, and load them into typed tables.

Files are UTF-8 with a header row, and quotes are escaped by doubling, as in spreadsheets. A null is an
empty field and an empty string is ``""``, so no sentinel value is needed for null.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from loadproof.errors import StorageError
from loadproof.functions import first_case
from loadproof.functions.parsing import parse
from loadproof.operators.joins import lookup_join
from loadproof.sources.storage import (
    materialize,
    paths_overlap,
    qualify_path,
    write_table,
)

RAW_RECORD_COLUMN = "raw_record"
LINE_END = "\n"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


class CsvFiles(NamedTuple):
    """A CSV file or folder of CSV files. Set ``columns`` if they contain only a subset of the table's columns.

    Quoted values may span lines, so by default a file is not splittable and is read by a single task. Set
    ``one_line_records`` if no record spans lines, which lets Spark split a large file across tasks.
    """

    location: str
    columns: Sequence[str] | None = None
    line_end: str = LINE_END
    one_line_records: bool = False


class LoadResult(NamedTuple):
    """The loaded and quarantined tables written by a flat-file load."""

    loaded: DataFrame
    quarantined: DataFrame


def write_csv(rows: DataFrame, location: str) -> None:
    """Write the rows as a folder of CSV files, overwriting any existing output."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep=LINE_END).csv(location)


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read CSV files recursively with the given schema, failing on a header mismatch or a malformed record."""
    return _build_reader(spark, schema, LINE_END).csv(
        location, mode="FAILFAST", recursiveFileLookup=True
    )


def load_csv(
    spark: SparkSession,
    files: CsvFiles,
    schema: StructType,
    key: str,
    table: str,
    quarantine: str,
) -> LoadResult:
    """Load CSV files into the Parquet table at ``table`` and quarantine malformed records.

    A record is malformed if it has the wrong number of fields, a value that cannot be cast losslessly (see
    `loadproof.functions.parsing.parse`), or a null or duplicate ``key``. It is written to the table at
    ``quarantine`` with its ``problem``, its ``raw_record`` text and the fields that parsed successfully.
    Columns missing from the files are filled with nulls.
    """
    for target in (table, quarantine):
        if paths_overlap(
            qualify_path(spark, files.location), qualify_path(spark, target)
        ):
            raise StorageError(
                f"writing to {target} would change the files in {files.location}"
            )
    csv_columns = list(files.columns or schema.names)
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*csv_columns, RAW_RECORD_COLUMN]]
    )
    reader = _build_reader(
        spark, string_schema, files.line_end, multi_line=not files.one_line_records
    )
    # Materialize full records so that CSV column pruning cannot change which ones are flagged as corrupt.
    raw_df = materialize(
        reader.csv(files.location, columnNameOfCorruptRecord=RAW_RECORD_COLUMN),
        "records",
    )

    null_string = lit(None).cast("string")
    parsed_fields = {
        f.name: parse(col(f.name) if f.name in csv_columns else null_string, f.dataType)
        for f in schema
    }
    typed_columns = {
        name: when(field.exact, field.value).alias(name)
        for name, field in parsed_fields.items()
    }
    keyed_df = raw_df.withColumn("_key", typed_columns[key])
    duplicate_keys = (
        keyed_df.groupBy("_key").agg(count("*").alias("_uses")).where("_uses > 1")
    )
    problems = [
        (isnotnull(RAW_RECORD_COLUMN), "wrong number of fields"),
        *(
            (~parsed_fields[name].exact, f"{name} does not fit its type")
            for name in csv_columns
        ),
        (isnull("_key"), f"{key} is missing"),
        (isnotnull("_uses"), f"{key} is repeated"),
    ]
    checked_df = lookup_join(
        keyed_df, materialize(duplicate_keys, "repeated-keys"), "_key"
    ).withColumn("problem", first_case(problems))
    raw_record = coalesce(
        RAW_RECORD_COLUMN, to_csv(struct(*csv_columns), _CSV_OPTIONS)
    ).alias(RAW_RECORD_COLUMN)
    return LoadResult(
        write_table(
            checked_df.where("problem IS NULL").select(*typed_columns.values()), table
        ),
        write_table(
            checked_df.where("problem IS NOT NULL").select(
                *typed_columns.values(), "problem", raw_record
            ),
            quarantine,
        ),
    )


def _build_reader(
    spark: SparkSession, schema: StructType, line_end: str, multi_line: bool = True
) -> DataFrameReader:
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=multi_line,
        enforceSchema="false",
        # Spark replaces an empty field with nullValue, then reads any string equal to nullValue as null.
        # A random value that appears in no file ensures that only empty fields become null.
        nullValue=uuid.uuid4().hex,
        # Without these two options, the parser drops NUL characters near a line ending or a quote.
        lineSep=line_end,
        charToEscapeQuoteEscaping='"',
    )
