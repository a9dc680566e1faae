"""Streaming queries that validate a table as its files arrive.

Each function takes the staging area, which provides the fully loaded tables, the ``landing`` directory where
one table's Parquet files arrive, and an ``output`` directory. It returns a `StoredStream` that has not
been started. Results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, to_date, when

from loadproof.functions import first_case, named
from loadproof.land.repair.accounting import get_latest_owners
from loadproof.land.rules import (
    WELL_TRACT_DUPLICATE_CHECK,
    INTEREST_LINE_FIELDS,
    LAND_RULES,
    RECIPROCAL_LINK_CHECK,
    SINGLE_LINE_CHECKS,
)
from loadproof.operators.findings import FAIL, PASS, count_status
from loadproof.operators.joins import filter_by_keys
from loadproof.sources.staging import Staging
from loadproof.streaming.open_links import OpenLinks
from loadproof.streaming.stored_stream import Landing, StoredStream, upsert_on


def watch_interest_lines(
    staging: Staging, landing: Landing, output: str
) -> StoredStream:
    """Validate interest lines as they arrive and append the findings to a log."""
    rules = LAND_RULES.select(*SINGLE_LINE_CHECKS)
    return StoredStream(
        landing.into(staging, "tract_doi").table("tract_doi"),
        output,
        schema="area string, checklist string, record_id bigint, status string, message string",
        finish=lambda batch_df: rules.log_rows(staging.replacing(tract_doi=batch_df)),
    )


def watch_daily_failure_rates(
    staging: Staging, landing: Landing, output: str
) -> StoredStream:
    """Track interest line failure rates by extraction date, so a bad batch is visible immediately."""
    findings = LAND_RULES.select(*INTEREST_LINE_FIELDS).findings(
        landing.into(staging, "tract_doi"), ["extracted_at"]
    )
    failure_rates = findings.groupBy(
        to_date("extracted_at").alias("extract_day"), "checklist"
    ).agg(
        count("*").alias("line_count"),
        count_status(FAIL).alias("failed_count"),
        (count_status(FAIL) / count("*")).alias("failed_share"),
    )
    return StoredStream(
        failure_rates, output, merge=upsert_on(["extract_day", "checklist"])
    )


def watch_owner_feed(staging: Staging, landing: Landing, output: str) -> StoredStream:
    """Upsert the latest accounting record per owner number and reconcile it with the staged owners."""
    owners = staging["land_owner"]
    name_key = owners.key("owner_name")
    staged_owners = owners.rows.select(
        owners.key("owner_number").alias("owner_number"), name_key.alias("name")
    )
    # At least one staged name differs from the feed name if and only if the min or max name does.
    aggregates = {
        "owners": count("*"),
        "least_name": F.min("name"),
        "greatest_name": F.max("name"),
    }
    name_differs = (name_key != col("least_name")) | (name_key != col("greatest_name"))
    outcome = first_case(
        [(isnull("owners"), "not_loaded"), (name_differs, "name_differs")], "agrees"
    )

    def reconcile_batch(batch_df: DataFrame) -> DataFrame:
        owner_stats = (
            filter_by_keys(staged_owners, batch_df, "owner_number")
            .groupBy("owner_number")
            .agg(*named(aggregates))
        )
        return batch_df.join(owner_stats, "owner_number", "left").withColumn(
            "outcome", outcome
        )

    return StoredStream(
        get_latest_owners(landing.into(staging, "acctg_feed")).withColumnRenamed(
            "number", "owner_number"
        ),
        output,
        schema="owner_number string, owner_name string, extracted_at timestamp_ntz, outcome string",
        merge=upsert_on(["owner_number"]),
        finish=reconcile_batch,
    )


def watch_one_way_links(
    staging: Staging, landing: Landing, output: str
) -> StoredStream:
    """Track cross references whose reciprocal link has not arrived yet."""
    return OpenLinks(
        RECIPROCAL_LINK_CHECK,
        landing.into(staging, "cross_reference")["cross_reference"],
        output,
    )


def watch_payee_totals(staging: Staging, landing: Landing, output: str) -> StoredStream:
    """Track the running payee total per provision and check that it equals the provision amount."""
    payees = (
        landing.into(staging, "payee").table("payee").where("provision_id IS NOT NULL")
    )
    payee_totals = payees.groupBy("provision_id").agg(
        count("*").alias("payee_count"), F.sum("payee_amount").alias("payee_total")
    )
    provision_amounts = staging.table("provision").select(
        "provision_id", "provision_amount"
    )
    status = when(col("payee_total") != col("provision_amount"), FAIL).otherwise(PASS)
    return StoredStream(
        payee_totals,
        output,
        schema="provision_id bigint, payee_count bigint, payee_total decimal(28,2), status string",
        merge=upsert_on(["provision_id"]),
        finish=lambda batch_df: batch_df.join(
            provision_amounts, "provision_id"
        ).withColumn("status", status),
    )


def watch_well_tract_duplicates(
    staging: Staging, landing: Landing, output: str
) -> StoredStream:
    """Track groups of duplicate well tracts, with no limit on how late a duplicate can arrive."""
    groups = WELL_TRACT_DUPLICATE_CHECK.groups(
        landing.into(staging, "asset_tract")["asset_tract"]
    )
    duplicate_groups = groups.where("row_count > 1").selectExpr(
        "lowest_id AS record_id", "highest_id", "row_count AS copies", "group AS _group"
    )
    return StoredStream(duplicate_groups, output, merge=upsert_on(["_group"]))
