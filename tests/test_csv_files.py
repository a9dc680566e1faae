from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import to_json

from loadproof.land.audit.jobs import load_staging
from loadproof.land.layout import RECORD_TABLES, open_staging
from loadproof.land.repair.flat_files import load_flat_files
from loadproof.session import default_settings, map_parallel
from loadproof.sources import csv_files
from loadproof.sources.csv_files import read_csv, write_csv
from tests.support import assert_rows_equal, make_df

# Synthetic strings that cover CSV writer and reader edge cases.
EDGE_CASE_STRINGS = [None, "", " ", " x ", "NULL", "\\N", "#x", "é０😀\xa0"]
EDGE_CASE_STRINGS += ['"', '""', 'a,"b"', "a\nb", "a\r\nb", "\r", "\\", '\\"']
TRACT_COLUMNS = ["agreement_tract_id", "tract_number", "gross_acres"]


def test_edge_case_values_round_trip_and_second_write_overwrites(spark, output):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    rows = [
        (first, 2**63 - 1, timestamp, last)
        for first in EDGE_CASE_STRINGS
        for last in EDGE_CASE_STRINGS
    ] + [(None,) * 4]
    df = make_df(
        spark, "first string, id bigint, time timestamp_ntz, last string", rows
    )
    write_csv(df, output)
    write_csv(df, output)
    assert_rows_equal(read_csv(spark, output, df.schema), rows)


def test_all_short_special_character_sequences_round_trip(spark, output):
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in product('",\r\n \\x\0\ufeff', repeat=length)
    ]
    df = make_df(spark, "first string, last string", zip(strings, reversed(strings)))
    write_csv(df, output)
    assert_rows_equal(read_csv(spark, output, df.schema), df)


# Shrinking is disabled because each example runs a Spark job.
@settings(max_examples=5, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.text(alphabet='",\r\n \\x')),
        min_size=50,
        max_size=100,
    )
)
def test_arbitrary_text_round_trips(spark, tmp_path_factory, rows):
    df = make_df(spark, "a string, b string", rows)
    path = str(tmp_path_factory.mktemp("csv") / "files")
    write_csv(df, path)
    assert_rows_equal(read_csv(spark, path, df.schema), rows)


def test_malformed_records_are_quarantined_with_their_raw_text(spark, tmp_path, output):
    # Synthetic, deliberately corrupted records.
    malformed = [
        '3,"a\nb",n/a',
        "4,0004",
        "5,0005,1,extra",
        "6,0006,12345678901",
        f"7,{'x' * 5000},?",
    ]
    lines = [",".join(TRACT_COLUMNS), "1,0001,1.5", '2,"",', *malformed]
    Path(tmp_path, "tracts.csv").write_text("\n".join(lines) + "\n")

    result_df = load_flat_files(
        spark, str(tmp_path / "tracts.csv"), "agreement_tract", output, TRACT_COLUMNS
    )
    quarantined_rows = [(record_id, False, None, None) for record_id in range(3, 8)]
    assert_rows_equal(
        result_df,
        [(1, True, "0001", Decimal("1.5")), (2, True, "", None), *quarantined_rows],
    )
    staged_df = open_staging(spark, output).table("agreement_tract")
    assert_rows_equal(
        staged_df.select(*TRACT_COLUMNS, "county"),
        [(1, "0001", Decimal("1.5"), None), (2, "", None, None)],
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine/agreement_tract.parquet")
    assert_rows_equal(
        quarantine_df.select("raw_record"), [[line] for line in malformed]
    )


def test_accepts_spreadsheet_bom_and_crlf_line_endings(spark, tmp_path, output):
    Path(tmp_path, "tracts.csv").write_bytes(
        f"{','.join(TRACT_COLUMNS)}\r\n1,0001,40\r\n".encode("utf-8-sig")
    )
    result_df = load_flat_files(
        spark,
        str(tmp_path / "tracts.csv"),
        "agreement_tract",
        output,
        TRACT_COLUMNS,
        "\r\n",
    )
    assert_rows_equal(result_df, [(1, True, "0001", 40)])


def test_rejects_files_with_mismatched_column_order(spark, tmp_path, output):
    Path(tmp_path, "tracts.csv").write_text(
        "agreement_tract_id,gross_acres,tract_number\n1,40,0001\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_flat_files(
            spark,
            str(tmp_path / "tracts.csv"),
            "agreement_tract",
            output,
            TRACT_COLUMNS,
        )


def load_lines(spark, folder, table, *lines, **options):
    """Load CSV lines and return the sorted loaded ids and a DataFrame of quarantined (id, problem) rows."""
    Path(folder, "records.csv").write_text("\n".join(lines) + "\n")
    output = f"{folder}/output"
    result_df = load_flat_files(
        spark, f"{folder}/records.csv", table, output, lines[0].split(","), **options
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine/{table}.parquet").select(
        RECORD_TABLES[table], "problem"
    )
    return sorted(row[0] for row in result_df.where("loaded").collect()), quarantine_df


def test_values_that_do_not_cast_losslessly_are_quarantined(spark, tmp_path):
    # Synthetic, deliberately corrupted records.
    invalid_values = ['"12,5"', "0.123456789", "1E-9", " 1", "NaN"]
    valid_values = ["12.5", "0.1234567800", "1E-8", "-.5"]
    lines = [
        f"{record_id},{acres}"
        for record_id, acres in enumerate(invalid_values + valid_values)
    ]
    loaded_ids, quarantine_df = load_lines(
        spark, tmp_path, "agreement_tract", "agreement_tract_id,gross_acres", *lines
    )
    assert loaded_ids == [5, 6, 7, 8]
    assert_rows_equal(
        quarantine_df,
        [(record_id, "gross_acres does not fit its type") for record_id in range(5)],
    )


def test_invalid_dates_and_arrays_are_quarantined(spark, tmp_path):
    # Synthetic, deliberately corrupted records.
    lines = [
        '1,2024-02-29,"[{""bill_to_id"":7},null]"',
        "2,2023-02-29,",
        "3,2024-02-29 10:00,",
        "4,2024,",
    ]
    lines += ["5,,[", '6,,"[{""bill_to_id"":7.5}]"', '7,,"[{""id"":7}]"', "8,,[7]"]
    loaded_ids, quarantine_df = load_lines(
        spark, tmp_path, "provision", "provision_id,first_call_date,bill_tos", *lines
    )
    assert loaded_ids == [1]
    columns = ["first_call_date"] * 3 + ["bill_tos"] * 4
    assert_rows_equal(
        quarantine_df,
        [
            (record_id, f"{column} does not fit its type")
            for record_id, column in enumerate(columns, 2)
        ],
    )


def test_missing_and_duplicate_ids_are_quarantined(spark, tmp_path):
    loaded_ids, quarantine_df = load_lines(
        spark, tmp_path, "payee", "payee_id,owner_number", "1,a", ",b", "2,c", "02,d"
    )
    assert loaded_ids == [1]
    assert_rows_equal(
        quarantine_df,
        [
            (None, "payee_id is missing"),
            (2, "payee_id is repeated"),
            (2, "payee_id is repeated"),
        ],
    )


def test_all_record_tables_round_trip_and_can_be_audited(
    spark, hostile_folder, tmp_path, output
):
    staging = open_staging(spark, hostile_folder)

    def assert_round_trip(table):
        df = staging.table(table)
        csv_path = f"{tmp_path}/{table}"
        write_csv(
            df.withColumns(
                {name: to_json(name) for name, dtype in df.dtypes if "array" in dtype}
            ),
            csv_path,
        )
        load_flat_files(spark, csv_path, table, output)
        assert_rows_equal(open_staging(spark, output).table(table), df)

    map_parallel(spark, assert_round_trip, RECORD_TABLES)
    reloaded_staging = staging.replacing(
        **{table: f"{output}/{table}.parquet" for table in RECORD_TABLES}
    )
    assert_rows_equal(
        load_staging(spark, reloaded_staging), load_staging(spark, staging)
    )


def test_large_file_of_single_line_records_is_split_into_partitions(
    spark, tmp_path, monkeypatch
):
    captured_rdds = []
    original_materialize = csv_files.materialize
    monkeypatch.setattr(
        csv_files,
        "materialize",
        lambda *args: captured_rdds.append(args[0].rdd) or original_materialize(*args),
    )
    lines = [
        "payee_id,owner_number",
        *(f"{record_id},OW{record_id:09}" for record_id in range(5000)),
    ]
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        loaded_ids, _ = load_lines(
            spark, tmp_path, "payee", *lines, one_line_records=True
        )
    assert loaded_ids == list(range(5000))
    assert captured_rdds[0].getNumPartitions() > 4
