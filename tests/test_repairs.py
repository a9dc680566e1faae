"""Tests for the tables written by repair jobs. Their return values are compared with SQL in test_jobs_against_sql."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from loadproof.land.checks import by_subject
from loadproof.land.layout import RECORD_TABLES, open_staging
from loadproof.land.repair import (
    accounting,
    defaults,
    interest_lines,
    links,
    promotion,
    tract_numbers,
)
from loadproof.operators.findings import filter_failures
from loadproof.operators.merge import assign_new_ids
from loadproof.sources.staging import table_location
from tests.support import assert_rows_equal, make_df, collect_rows


@pytest.fixture(scope="module")
def staging(spark, hostile_folder):
    return open_staging(spark, hostile_folder)


def after(staging, output_dir, *tables):
    """Return the staging area with the repaired tables swapped in, asserting that their schemas are unchanged."""
    locations = {table: table_location(output_dir, table) for table in tables}
    for table, location in locations.items():
        assert (
            staging.spark.read.parquet(location).schema == staging.table(table).schema
        )
    return staging.replacing(**locations)


def assert_unique_ids(df):
    ids = [row[0] for row in collect_rows(df)]
    assert len(set(ids) - {None}) == len(ids)


def test_fix_doi_defaults_changes_only_two_columns_and_is_idempotent(
    spark, staging, output
):
    defaults.fix_doi_defaults(spark, staging, output)
    repaired = after(staging, output, "tract_doi")
    assert_rows_equal(
        *(
            area.table("tract_doi").drop("billing_decimal", "conveyed_decimal")
            for area in (repaired, staging)
        )
    )
    assert defaults.fix_doi_defaults(spark, repaired).where("changed").isEmpty()


def test_default_allocations_preserve_null_arrays_and_null_tracts(land, output):
    tracts = [
        {"area_tract_id": 1},
        None,
        {"area_tract_id": 2, "allocation_factor": Decimal(0)},
    ]
    repaired = defaults.apply_defaults(
        land(land_area=[{"area_id": 1, "tracts": tracts}, {"area_id": 2}]), output
    )
    assert_rows_equal(
        repaired.table("land_area").select("tracts.allocation_factor"),
        [[[100, None, 0]], [None]],
    )


def test_only_manual_review_lines_fail_after_recoding(spark, staging, output):
    changes = interest_lines.fix_company_interest_types(
        spark, staging, output
    ).collect()
    assert {change.outcome for change in changes} == {"recoded", "manual"}
    repaired = after(staging, output, "tract_doi")

    still_failing_df = filter_failures(
        by_subject.check_doi_interest_type(spark, repaired)
    ).select("record_id")
    assert_rows_equal(
        still_failing_df,
        [[change.doi_id] for change in changes if change.outcome == "manual"],
    )
    new_codes = {change.doi_id: change.new_type_code for change in changes}
    original_rows = collect_rows(staging.table("tract_doi"))
    expected = [
        (doi_id, tract_id, new_codes.get(doi_id) or code, *rest)
        for doi_id, tract_id, code, *rest in original_rows
    ]
    assert_rows_equal(repaired.table("tract_doi"), expected)


def test_quarantine_rerun_writes_each_line_unchanged_to_exactly_one_output(
    spark, staging, output
):
    interest_lines.quarantine_interest_lines(
        spark, staging.without("setup_list"), output
    )
    interest_lines.quarantine_interest_lines(spark, staging, output)
    clean_df, quarantined_df = (
        spark.read.parquet(f"{output}/{name}/tract_doi.parquet")
        for name in ("clean", "quarantine")
    )
    assert_rows_equal(
        clean_df.union(quarantined_df.drop("reasons")), staging.table("tract_doi")
    )
    assert not clean_df.isEmpty() and quarantined_df.where("reasons IS NULL").isEmpty()


def test_inserting_reverse_links_makes_all_complete_links_reciprocal(
    spark, staging, output
):
    inserted_df = links.fix_one_way_links(spark, staging, output)
    repaired = after(staging, output, "cross_reference")
    stored_df = repaired.table("cross_reference")

    assert_unique_ids(stored_df)
    added_df = stored_df.exceptAll(staging.table("cross_reference"))
    assert_rows_equal(
        added_df.drop("cross_reference_id"), inserted_df.drop("source_id")
    )
    incomplete_df = stored_df.where(
        "concat(parent_type_code, parent_id, child_type_code, child_id) IS NULL"
    )
    still_failing_df = (
        by_subject.check_cross_references(spark, repaired)
        .select("record_id")
        .distinct()
    )
    assert_rows_equal(still_failing_df, incomplete_df.select("cross_reference_id"))
    assert links.fix_one_way_links(spark, repaired).isEmpty()


def test_deduplicating_well_tracts_remaps_only_well_endpoints(spark, land, output):
    tracts = [
        {"asset_tract_id": n, "asset_id": 1, "lot": lot}
        for n, lot in [(7, None), (9, " "), (8, "A")]
    ]
    link_rows = [
        (1, "ast ", 5, 9, "AST", None, 9),
        (2, "AGR", 1, 9, "AST", 1, 8),
        (3, None, 1, 9, "AST", 1, None),
    ]
    source = land(asset_tract=tracts, cross_reference=link_rows)

    assert_rows_equal(
        links.fix_asset_tract_duplicates(spark, source, output), [(9, 7, 2)]
    )
    repaired = after(source, output, "asset_tract", "cross_reference")
    assert_rows_equal(
        repaired.table("asset_tract"),
        source.table("asset_tract").where("asset_tract_id != 9"),
    )
    assert_rows_equal(
        repaired.table("cross_reference"),
        [(1, "ast ", 5, 7, "AST", None, 7), *link_rows[1:]],
    )


def test_only_manual_review_tract_numbers_fail_after_repair(spark, staging, output):
    changes_df = tract_numbers.fix_tract_numbers(spark, staging, output)
    old_to_new = dict(collect_rows(changes_df.select("old_number", "new_number")))
    assert [old_to_new[number] for number in ("12", "1.0", "００１２", "12A4", "")] == [
        "0012",
        "0001",
        "0012",
        None,
        None,
    ]

    repaired = after(staging, output, "agreement_tract", "asset_tract", "land_area")
    still_failing_df = filter_failures(
        by_subject.check_tract_numbers(spark, repaired)
    ).select("area", "record_id")
    assert_rows_equal(
        still_failing_df,
        changes_df.where("outcome = 'manual'").select("area", "record_id").distinct(),
    )


def test_merge_well_interests_preserves_other_columns_and_is_idempotent(
    spark, staging, output
):
    interest_columns = accounting.merge_well_interests(spark, staging, output).columns[
        1:
    ]
    merged = after(staging, output, "asset")
    assert_rows_equal(
        merged.table("asset").drop(*interest_columns),
        staging.table("asset").drop(*interest_columns),
    )
    assert accounting.merge_well_interests(spark, merged).where("changed").isEmpty()


def test_upsert_owners_assigns_unique_ids_and_is_idempotent(spark, staging, output):
    outcomes_df = (
        accounting.upsert_owners(spark, staging, output).select("outcome").distinct()
    )
    assert_rows_equal(outcomes_df, [["kept"], ["updated"], ["inserted"]])
    merged = after(staging, output, "land_owner")
    assert_unique_ids(merged.table("land_owner"))
    original_df, merged_df = (
        area.table("land_owner").drop("owner_name") for area in (staging, merged)
    )
    assert original_df.exceptAll(merged_df).isEmpty()
    assert_rows_equal(
        accounting.upsert_owners(spark, merged).select("outcome").distinct(), [["kept"]]
    )


def test_new_ids_do_not_depend_on_partitioning(spark):
    existing_df = make_df(spark, "new_id bigint", [[2**40], [-3]])
    first_df, second_df = (
        assign_new_ids(spark.range(9000, numPartitions=n), "id", existing_df, "new_id")
        for n in (1, 5)
    )
    assert_rows_equal(first_df, second_df)
    assert_rows_equal(
        first_df.agg(count_distinct("new_id"), F.min("new_id") > 2**40), [(9000, True)]
    )


def test_new_ids_are_assigned_below_existing_ids_to_avoid_overflow(spark):
    existing_df = make_df(spark, "new_id bigint", [[2**63 - 1], [-3]])
    assigned_df = assign_new_ids(spark.range(50), "id", existing_df, "new_id")
    assert_rows_equal(
        assigned_df.agg(count_distinct("new_id"), F.max("new_id") < -3), [(50, True)]
    )


def test_promotion_copies_records_unchanged_and_overwrites_previous_output(
    spark, data_dir, output
):
    source = open_staging(spark, str(data_dir / "sf0.01"))
    source.write_copy("payee", source.table("payee"), output)
    promoted_rows = promotion.promote_ready_agreements(spark, source, output).collect()
    assert Path(output, promotion.STATE_FILE).read_text() == "complete"
    for table in ("agreement", "agreement_tract", "tract_doi", "provision", "payee"):
        ids = [row.record_id for row in promoted_rows if row.table_name == table]
        expected_df = source.table(table).where(col(RECORD_TABLES[table]).isin(ids))
        assert ids
        assert_rows_equal(after(source, output, table).table(table), expected_df)
