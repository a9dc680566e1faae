"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from loadproof.land.checks import by_subject
from loadproof.land.layout import open_staging
from loadproof.land.rules import LAND_RULES
from loadproof.land.triage import causes, owners, rollups
from loadproof.operators.findings import COUNTED_FINDINGS_SCHEMA, explode_copies
from loadproof.operators.joins import lookup_join, pair_up, union_all
from loadproof.operators.report import example_ids, message_digest
from loadproof.operators.row_checks import RowCheck
from loadproof.orders.jobs import ORDER_RULES_PATH
from loadproof.plans.rule_file import read_rule_file
from loadproof.plans.rules import RulePack
from loadproof.sources.staging import Staging
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    largest_task_share,
    settings,
)

# Settings that make Spark plan small tables as if they were large.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = (
        spark.range(0, 90_000, 2).selectExpr("id DIV 4 AS key").groupBy("key").count()
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        actual_df = lookup_join(skewed_df, lookup_df, "key", how).groupBy("key").max()
        baseline_df = skewed_df.join(lookup_df, "key", how).groupBy("key").max()
        assert "skew=true" in get_executed_plan(actual_df)
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert_rows_equal(actual_df, baseline_df)


def test_explode_copies_distributes_one_finding_across_tasks(spark):
    findings_df = make_df(
        spark,
        COUNTED_FINDINGS_SCHEMA,
        [("A", "c", 1, "PASS", None, 100_001), ("A", "c", 2, "PASS", None, 1)],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        exploded_df = explode_copies(findings_df, chunk=500)
        assert_rows_equal(
            exploded_df.groupBy("record_id").count(), [(1, 100_001), (2, 1)]
        )
        assert (
            exploded_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 10_000
        )


def test_hot_tract_fan_out_is_counted_without_materializing_rows(spark, land):
    staging = land(agreement_tract=[{"agreement_tract_id": 1}])
    skewed_df = spark.range(200_000).selectExpr(
        "id AS doi_id",
        "1L AS agreement_tract_id",
        "'LESSOR' AS interest_type_code",
        "1 AS company_int",
    )
    staging = staging.replacing(
        tract_doi=union_all([staging.table("tract_doi"), skewed_df])
    )
    assert_rows_equal(
        LAND_RULES.select("tract_lessor_and_company")
        .findings(staging)
        .select("copies"),
        [[200_000**2]],
    )


def test_row_checks_share_one_column_pruned_scan(spark, sample_folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(by_subject.check_doi_fields(spark, sample_folder))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        re.findall(r"(\w+):", read_schema)
        == "doi_id owner_number owner_name billing_decimal conveyed_decimal".split()
    )
    assert "Exchange" not in plan


def test_shared_scan_preserves_findings(spark, hostile_folder):
    staging = open_staging(spark, hostile_folder)
    area_rules = LAND_RULES.in_areas("AgreementProvision", "Area", "AreaTract")
    pack = area_rules.where(lambda rule: isinstance(rule.check, RowCheck))
    assert_rows_equal(
        pack.log_rows(staging),
        union_all(RulePack([rule]).log_rows(staging) for rule in pack.rules),
    )


def test_audit_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, sample_folder
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        log_df = LAND_RULES.log_rows(open_staging(spark, sample_folder))
        plan = log_df._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(
        "Python|Pandas|Cartesian|Broadcast|SinglePartition|Window", plan
    )


@pytest.mark.parametrize("top_five", [example_ids, message_digest])
def test_top_five_limit_is_applied_before_shuffle(spark, top_five):
    log_df = spark.range(1000).selectExpr(
        "string(id % 2) AS checklist",
        "id AS record_id",
        "if(id < 0, '', 'FAIL') AS status",
        "string(id) AS message",
    )
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(top_five(log_df))
    )


def test_pair_up_matches_inner_join(spark):
    left_df = spark.range(700).selectExpr(
        "if(id < 400, 0, nullif(id % 90, 5)) AS key", "id AS a"
    )
    right_df = spark.range(400).selectExpr(
        "int(if(id < 250, 0, nullif(id % 120, 7))) AS key", "id AS b"
    )
    assert_rows_equal(pair_up(left_df, right_df, "key"), left_df.join(right_df, "key"))


def test_differences_for_skewed_well_number_are_distributed_across_tasks(spark, land):
    staging = land(
        asset=[
            {"asset_id": n, "asset_number": "0", "wi_calc": -1} for n in range(2000)
        ],
        acctg_feed=[
            {"feed_name": "WELL", "well_number": "0", "wi": n} for n in range(2000)
        ],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        differences_df = causes.well_value_differences(spark, staging)
        assert differences_df.count() == 2000**2
        assert largest_task_share(differences_df) < 0.1


def test_candidates_for_skewed_owner_name_are_distributed_across_tasks(
    spark, land, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        owners,
        "pair_up",
        lambda *args: joined_dfs.append(pair_up(*args)) or joined_dfs[-1],
    )
    staging = land(
        land_owner=[{"owner_id": n, "owner_name": "UNKNOWN"} for n in range(2000)],
        acctg_feed=[
            {"feed_name": "OWNER", "owner_number": str(n), "owner_name": "UNKNOWN"}
            for n in range(2000)
        ],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert owners.owner_match_candidates(spark, staging).count() == 2000**2
        assert largest_task_share(joined_dfs[-1]) < 0.1


def test_rules_on_same_relation_share_aggregation_and_preserve_findings(
    spark, hostile_folder
):
    layout, pack = read_rule_file(ORDER_RULES_PATH)
    staging, pack = Staging(spark, layout, hostile_folder), pack.select(
        "order_line_roles", "order_total"
    )
    assert get_executed_plan(pack.log_rows(staging)).count("FileScan") == 2
    assert_rows_equal(
        pack.log_rows(staging),
        union_all(RulePack([rule]).log_rows(staging) for rule in pack.rules),
    )


def test_readiness_computes_flags_in_one_pass_per_table(spark, sample_folder):
    plan = (
        rollups.agreement_readiness(spark, sample_folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") <= 17
