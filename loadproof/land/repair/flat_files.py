"""Load a legacy system's flat files into typed staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadproof.errors import StagingError
from loadproof.land.layout import RECORD_TABLES, SCHEMAS
from loadproof.operators.joins import union_all
from loadproof.sources.csv_files import LINE_END, CsvFiles, load_csv
from loadproof.sources.staging import table_location
from loadproof.sources.storage import join_path


def load_flat_files(
    spark: SparkSession,
    files: str,
    table: str,
    output: str,
    columns: Sequence[str] | None = None,
    line_end: str = LINE_END,
    one_line_records: bool = False,
) -> DataFrame:
    """Load CSV files into a land table in the staging directory ``output``, using the table's declared schema.

    There is no schema inference or rounding, so digit strings keep their leading zeros. Arrays are JSON-encoded.
    Malformed records, and those with a missing or duplicate id, go to the ``quarantine`` directory with their raw text.
    Returns every record's id, a ``loaded`` flag and, for loaded records, the values.

    Args:
        columns: the columns in the files, in order. Must include the id column. Defaults to all table columns.
        line_end: the record separator.
        one_line_records: whether no value contains a line separator, so large files can be split across tasks.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    id_column = RECORD_TABLES[table]
    if columns and not {id_column} <= set(columns) <= set(schema.names):
        raise StagingError(
            f"the columns must include {id_column} and be among {', '.join(schema.names)}"
        )
    quarantine_path = table_location(join_path(output, "quarantine"), table)
    csv_files = CsvFiles(files, columns, line_end, one_line_records)
    loaded_df, quarantined_df = load_csv(
        spark,
        csv_files,
        schema,
        id_column,
        table_location(output, table),
        quarantine_path,
    )
    value_cols = [name for name in columns or schema.names if name != id_column]
    quarantined_ids_df = quarantined_df.select(id_column, lit(False).alias("loaded"))
    return union_all(
        [
            loaded_df.select(id_column, lit(True).alias("loaded"), *value_cols),
            quarantined_ids_df,
        ]
    )
