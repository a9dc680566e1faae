"""Root cause reports with the values needed to fix failed checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    stack,
    when,
)

from loadproof.functions import or_zero
from loadproof.land.layout import Source, open_staging
from loadproof.land.rules import COMBINATION_CODES, LAND_RULES, WELL_MEASURES
from loadproof.operators.findings import FAIL, filter_failures
from loadproof.operators.joins import hint_shuffle_join, pair_up, union_all
from loadproof.sources.staging import Staging

# Join keys per accounting feed: (feed input, key column), then (corresponding staging table, key column).
_FEED_JOIN_KEYS = {
    "WELL": (("well_feed", "well_number"), ("asset", "asset_number")),
    "OWNER": (("owner_feed", "owner_number"), ("land_owner", "owner_number")),
}


def invalid_code_combinations(spark: SparkSession, source: Source) -> DataFrame:
    """Return code combinations in use but missing from the reference table, so they can be mapped or added."""
    staging = open_staging(spark, source)
    findings = LAND_RULES.select("agreement_codes").findings(
        staging, carry=COMBINATION_CODES
    )
    return (
        filter_failures(findings)
        .groupBy(
            *(
                staging["code_combination"].key(code).alias(code)
                for code in COMBINATION_CODES
            )
        )
        .agg(
            count("*").alias("tract_count"),
            count_distinct("record_id").alias("agreement_count"),
            F.min("record_id").alias("first_agreement_id"),
        )
    )


def landgrid_gaps_by_county(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize tracts with no land grid match by county. Gaps suggest the client uses a custom grid there."""
    staging = open_staging(spark, source)
    county_keys = ["state_abbr", "county"]
    findings = LAND_RULES.select("tract_landgrid").findings(
        staging, carry=[*county_keys, "gross_acres"]
    )
    is_unmatched = col("status") == FAIL
    return findings.groupBy(
        *(staging["agreement_tract"].key(name).alias(name) for name in county_keys)
    ).agg(
        count("*").alias("tract_count"),
        count_if(is_unmatched).alias("unmatched_count"),
        or_zero(F.sum(when(is_unmatched, col("gross_acres")))).alias("unmatched_acres"),
        (count_if(is_unmatched) / count("*")).alias("unmatched_share"),
    )


def find_unbalanced_provisions(staging: Staging) -> DataFrame:
    """Return provisions whose payee amounts do not sum to the provision amount, with their payee totals."""
    grouped_payees = staging.table("payee").groupBy("provision_id")
    totals = grouped_payees.agg(
        F.sum("payee_amount").alias("payee_total"),
        count("*").alias("payee_count"),
        count_if(isnull("payee_amount")).alias("missing_amounts"),
    )
    unbalanced = (
        staging.table("provision")
        .join(totals, "provision_id")
        .where("payee_total != provision_amount")
    )
    return unbalanced.withColumn(
        "difference", expr("payee_total - provision_amount").cast("decimal(28,2)")
    )


def payee_imbalances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the difference between the payee total and the provision amount for each unbalanced provision."""
    amount_columns = ["provision_amount", "payee_total", "difference"]
    provisions = find_unbalanced_provisions(open_staging(spark, source))
    return provisions.select(
        "provision_id",
        "agreement_id",
        *amount_columns,
        "payee_count",
        "missing_amounts"
    )


def well_value_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Return both values for each well interest that differs from the accounting feed, treating nulls as 0."""
    staging = open_staging(spark, source)
    wells = staging["asset"]
    feed = staging["well_feed"]

    def unpivot_measures(suffix: str, value_column: str) -> Column:
        stack_args = (
            arg
            for measure in WELL_MEASURES
            for arg in (lit(measure), or_zero(measure + suffix))
        )
        return stack(lit(len(WELL_MEASURES)), *stack_args).alias(
            "measure", value_column
        )

    asset_values = wells.rows.select(
        "asset_id",
        wells.key("asset_number").alias("number"),
        unpivot_measures("_calc", "asset_value"),
    )
    # Deduplicate the feed values so the filter discards at most one joined row per well and measure.
    feed_values = feed.rows.select(
        feed.key("well_number").alias("number"), unpivot_measures("", "feed_value")
    ).distinct()
    return (
        pair_up(
            hint_shuffle_join(asset_values),
            hint_shuffle_join(feed_values),
            ["number", "measure"],
        )
        .where("feed_value != asset_value")
        .selectExpr(
            "asset_id",
            "measure",
            "feed_value",
            "asset_value",
            "feed_value - asset_value AS difference",
        )
    )


def accounting_unmatched_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return staging-only and feed-only well and owner numbers. The log cannot identify the feed-only ones."""
    staging = open_staging(spark, source)
    all_numbers = union_all(
        staging[table_name].rows.select(
            lit(feed_name).alias("feed_name"),
            staging[table_name].key(key_column).alias("record_number"),
            staging[table_name].record_id.alias("record_id"),
        )
        for feed_name, sides in _FEED_JOIN_KEYS.items()
        for table_name, key_column in sides
    )
    # record_id is null for feed rows, so counting it gives the number of staged rows.
    number_counts = (
        all_numbers.where("record_number IS NOT NULL")
        .groupBy("feed_name", "record_number")
        .agg(
            count("*").alias("row_count"),
            count("record_id").alias("staged_rows"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    found_in = (
        when(col("staged_rows") == 0, "feed").otherwise("staging").alias("found_in")
    )
    unmatched_numbers = number_counts.where("staged_rows IN (0, row_count)")
    return unmatched_numbers.select(
        "feed_name", "record_number", found_in, "row_count", "first_record_id"
    )
