from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadproof.land.layout import SCHEMAS
from loadproof.land.streams import watches
from loadproof.sources.batches import BatchTable
from loadproof.streaming import stored_stream
from loadproof.streaming.stored_stream import Landing
from tests.support import make_arrow_table, assert_rows_equal, settings


@pytest.fixture
def deliveries(spark, tmp_path, output):
    """Yield a factory for functions that write landing files, resume a checkpointed stream and return its output."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def make_ingest(build_stream, staging, table_name):
        def ingest(*batches):
            for rows in batches:
                pq.write_table(
                    make_arrow_table(SCHEMAS[table_name], rows),
                    landing_dir / f"{next(file_ids)}.parquet",
                )
            stream = build_stream(
                staging, Landing(str(landing_dir), files_per_batch=1), output
            )
            stream.catch_up()
            return stream.read()

        return ingest

    with settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored_stream, "BATCHES_PER_SNAPSHOT", 2)
        yield make_ingest


def crash_after_next_write(monkeypatch):
    """Fail the stream after the next batch is written but before it is committed to the checkpoint."""
    original_write = BatchTable.write

    def write_then_crash(table, df, batch_id):
        monkeypatch.undo()
        original_write(table, df, batch_id)
        raise RuntimeError("outage")

    monkeypatch.setattr(BatchTable, "write", write_then_crash)


def test_findings_are_logged_once_when_batch_is_replayed(land, deliveries, monkeypatch):
    companies = [
        {"setup_id": n, "list_name": "COMPANY", "company_code": "CO"} for n in (1, 2)
    ]
    ingest = deliveries(
        watches.watch_interest_lines, land(setup_list=companies), "tract_doi"
    )
    assert ingest([{"doi_id": 1}]).count() == 3

    crash_after_next_write(monkeypatch)
    with pytest.raises(StreamingQueryException, match="outage"):
        ingest([{"doi_id": 2, "company_int": 1, "owner_name": "co "}])
    assert_rows_equal(
        ingest([{"doi_id": 3}]).groupBy("record_id").count(), [(1, 3), (2, 5), (3, 3)]
    )


def test_late_rows_are_aggregated_by_event_date(land, deliveries):
    ingest = deliveries(watches.watch_daily_failure_rates, land(), "tract_doi")
    march = datetime(2025, 3, 3, 23, 59)
    april = datetime(2025, 4, 13)
    ingest(
        [
            {"doi_id": 1, "extracted_at": march},
            {"doi_id": 2, "extracted_at": april},
            {"doi_id": 3},
        ]
    )
    rates_df = ingest(
        [{"doi_id": 4, "extracted_at": march, "billing_decimal": 0}], [{"doi_id": 5}]
    )
    assert_rows_equal(
        rates_df.where("checklist = 'doi_billing'").drop("checklist"),
        [
            (date(2025, 3, 3), 2, 1, 0.5),
            (date(2025, 4, 13), 1, 1, 1.0),
            (None, 2, 2, 1.0),
        ],
    )


def test_older_feed_row_does_not_overwrite_newer_row(land, deliveries):
    # Synthetic owner records.
    owners = [(1, "A", "Ann"), (2, "B", "Bo"), (3, "B", "Bea"), (4, "A", None)]
    ingest = deliveries(watches.watch_owner_feed, land(land_owner=owners), "acctg_feed")
    older_ts = datetime(2025, 3, 3)
    newer_ts = datetime(2025, 4, 1)

    def make_feed_rows(*rows):
        return [
            dict(
                zip(
                    ["feed_name", "owner_number", "owner_name", "extracted_at"],
                    ("OWNER", *r),
                )
            )
            for r in rows
        ]

    assert_rows_equal(
        ingest(make_feed_rows(("a ", "Al", newer_ts), (None, "X", newer_ts))),
        [("A", "Al", newer_ts, "name_differs")],
    )
    assert_rows_equal(
        ingest(
            make_feed_rows(
                ("A", "Zed", older_ts),
                ("A", "ann ", newer_ts),
                ("B", "Bo", None),
                ("C", None, older_ts),
            )
        ),
        [
            ("A", "ann ", newer_ts, "agrees"),
            ("B", "Bo", None, "name_differs"),
            ("C", None, older_ts, "not_loaded"),
        ],
    )


def test_one_way_link_is_retracted_when_reverse_link_arrives(land, deliveries):
    ingest = deliveries(watches.watch_one_way_links, land(), "cross_reference")
    forward = ("AGR", 1, None, "AST", 2, 5)
    reverse = ("ast ", 2, 5, "AGR", 1, 0)
    invalid = (None, 1, 0, None, 1, 0)
    self_loop = ("AGR", 3, 0, "AGR", 3, None)

    assert_rows_equal(
        ingest([(1, *forward), (2, *invalid), (3, *self_loop)]),
        [(1, *forward), (2, *invalid)],
    )
    assert_rows_equal(ingest([(4, *forward)], [(5, *reverse)]), [(2, *invalid)])
    assert_rows_equal(
        ingest([(6, *forward), (7, *invalid)]), [(2, *invalid), (7, *invalid)]
    )


def test_provision_passes_after_last_payee_arrives(
    land, deliveries, monkeypatch, output
):
    provisions = [
        {"provision_id": n, "provision_amount": Decimal("0.30")} for n in (1, 2)
    ]
    ingest = deliveries(watches.watch_payee_totals, land(provision=provisions), "payee")
    first_batch = [(1, 1, Decimal("0.10")), (2, 2, None), (3, None, 1), (4, 99, 1)]
    assert_rows_equal(
        ingest(first_batch), [(1, 1, Decimal("0.10"), "FAIL"), (2, 1, None, "PASS")]
    )

    crash_after_next_write(monkeypatch)
    with pytest.raises(StreamingQueryException, match="outage"):
        ingest([(5, 1, Decimal("0.20"))])
    assert not Path(output, "checkpoint", "commits", "1").exists()
    assert_rows_equal(ingest(), [(1, 2, Decimal("0.30"), "PASS"), (2, 1, None, "PASS")])


def test_duplicate_tract_group_keeps_one_row_when_lower_id_arrives(land, deliveries):
    ingest = deliveries(watches.watch_well_tract_duplicates, land(), "asset_tract")
    assert_rows_equal(
        ingest([{"asset_tract_id": 5}, {"asset_tract_id": 6, "lot": "A"}]), []
    )
    assert_rows_equal(
        ingest([{"asset_tract_id": 9, "lot": " ", "twp": 0}]), [(5, 9, 2)]
    )
    assert_rows_equal(ingest([{"asset_tract_id": 2, "asset_id": -1}]), [(2, 9, 3)])


def test_uses_rocksdb_state_store_regardless_of_session_config(
    spark, land, deliveries, output
):
    assert "HDFSBacked" in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    deliveries(watches.watch_well_tract_duplicates, land(), "asset_tract")(
        [{"asset_tract_id": 5}]
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "checkpoint", "offsets", "0").read_text()
    )


def test_micro_batch_does_not_list_previous_batches(land, deliveries, monkeypatch):
    listed_tables = []
    original_batches = BatchTable.batches
    monkeypatch.setattr(
        BatchTable,
        "batches",
        lambda table: listed_tables.append(Path(table.location).name)
        or original_batches(table),
    )
    ingest = deliveries(watches.watch_well_tract_duplicates, land(), "asset_tract")
    assert_rows_equal(ingest(*([{"asset_tract_id": n}] for n in range(5))), [(0, 4, 5)])
    assert listed_tables == ["snapshots"]
