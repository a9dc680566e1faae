from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from loadproof.errors import RuleError, StagingError, StorageError
from loadproof.land.layout import LAND_LAYOUT, SCHEMAS, open_staging
from loadproof.sources.batches import BatchTable, get_latest_rows
from loadproof.sources.staging import Input, Layout, Staging
from loadproof.sources.storage import (
    exists,
    materialize,
    new_scratch_path,
    temporary_folder,
    write_parquet,
)
from tests.support import assert_rows_equal, make_df, write_tables

ITEM_LAYOUT = Layout(
    {"item": "id bigint, price double, parts array<struct<name string>>"},
    {
        "item": Input("item", "id", read_as={"price": "decimal(4,2)"}),
        "part": Input("item", elements="parts", parent_column="id"),
    },
)


@pytest.mark.parametrize(
    ("stored", "complaint"),
    [
        ({}, "'item' is missing"),
        (
            {"item": "id bigint, parts array<struct<name string>>"},
            "column 'price' is missing",
        ),
        (
            {"item": "id string, price double, parts array<struct<name string>>"},
            "'id' is string, not bigint",
        ),
        (
            {"item": "id bigint, price double, parts array<struct<code string>>"},
            "'parts.name' is missing",
        ),
    ],
)
def test_validate_reports_missing_table_or_schema_mismatch(
    spark, tmp_path, stored, complaint
):
    with pytest.raises(StagingError, match=complaint):
        Staging(spark, ITEM_LAYOUT, write_tables(tmp_path, stored, {})).validate()


def test_reads_only_declared_columns(spark, tmp_path):
    schemas = {
        "item": "note string, parts array<struct<size int, name string>>, price double, id bigint"
    }
    folder = write_tables(
        tmp_path, schemas, {"item": [("n", [{"size": 1, "name": "a"}], 0.5, 7)]}
    )
    assert_rows_equal(
        Staging(spark, ITEM_LAYOUT, folder).table("item"), [(7, 0.5, [["a"]])]
    )


def test_inputs_cast_values_and_explode_arrays(spark):
    rows = [
        (1, 0.125, [{"name": None}, None]),
        (2, -0.125, None),
        (3, float("nan"), []),
        (4, 100.0, None),
    ]
    staging = Staging(
        spark,
        ITEM_LAYOUT,
        sources={"item": make_df(spark, ITEM_LAYOUT.schemas["item"], rows)},
    )
    assert_rows_equal(
        staging["item"].rows.select("price"),
        [[Decimal("0.13")], [Decimal("-0.13")], [None], [None]],
    )
    assert_rows_equal(staging["part"].rows, [(1, None)])
    assert_rows_equal(staging.without("item").row_counts(), [("item", 0), ("part", 0)])


def test_rejects_unknown_table_and_input_names(spark):
    with pytest.raises(StagingError, match="no table feed"):
        Staging(spark, ITEM_LAYOUT, absent=["feed"])
    with pytest.raises(RuleError, match="no input 'feed'"):
        Staging(spark, ITEM_LAYOUT)["feed"]


def test_row_counts_match_all_24_land_inputs(spark, hostile_folder):
    staging = open_staging(spark, hostile_folder).validate()
    assert len(staging) == 24
    assert_rows_equal(
        staging.row_counts(),
        [(name, table.rows.count()) for name, table in staging.items()],
    )


def test_write_copy_refuses_to_overwrite_staging_tables(spark, tmp_path):
    staging = Staging(
        spark,
        LAND_LAYOUT,
        write_tables(tmp_path, SCHEMAS, {"payee": [{"payee_id": 1}]}),
    )
    with pytest.raises(StorageError, match="would change the staging table 'payee'"):
        staging.write_copy(
            "payee", staging.table("payee"), f"file://{tmp_path}/elsewhere/.."
        )
    assert staging.table("payee").count() == 1


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark):
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")


def test_batch_table_reads_only_committed_batches_without_duplicates(spark, output):
    table = BatchTable(spark, output, "key string, value int")
    assert_rows_equal(get_latest_rows(table.read_numbered(), ["key"]), [])
    for batch_id, rows in [
        (9, [("a", 1), (None, 1)]),
        (10, [("a", 0)]),
        (10, [("a", None)]),
        (11, [("a", 3)]),
    ]:
        table.write(make_df(spark, "key string, value int", rows), batch_id)
    Path(output, "batch=11", "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [("a", 1), (None, 1), ("a", None)])
    assert_rows_equal(
        get_latest_rows(table.read_numbered(), ["key"]), [("a", None), (None, 1)]
    )


def test_temporary_folder_deletes_only_its_own_data_on_exit(spark):
    materialized_df = materialize(spark.range(3), "kept")
    with temporary_folder(spark, "passing") as folder:
        write_parquet(spark.range(3), f"{folder}/table")
    assert not exists(spark, folder) and materialized_df.count() == 3
