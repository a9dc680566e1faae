"""Sync wells and owners with the latest records in the accounting feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, isnull, when

from loadproof.functions import first_case
from loadproof.land.layout import Source, open_staging
from loadproof.land.rules import WELL_MEASURES
from loadproof.operators.joins import lookup_join, union_all
from loadproof.operators.merge import detect_changes, get_latest_per_key, assign_new_ids
from loadproof.sources.staging import Staging
from loadproof.sources.storage import new_scratch_path


def get_latest_owners(staging: Staging) -> DataFrame:
    """Return the feed's latest ``owner_name`` and ``extracted_at`` per ``number``, breaking ties by greatest name."""
    feed = staging["owner_feed"]
    feed_df = feed.rows.withColumn("number", feed.key("owner_number"))
    return get_latest_per_key(feed_df, "number", ["extracted_at", "owner_name"])


def merge_well_interests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the latest interests from the accounting feed into a copy of the well table.

    Nulls in the feed do not overwrite existing values. Returns every well's interests as written, with a
    ``changed`` flag.
    """
    staging = open_staging(spark, source)
    output = output or new_scratch_path(spark, "repair")
    wells = staging["asset"]
    feed = staging["well_feed"]
    feed_df = feed.rows.withColumn("number", feed.key("well_number"))
    latest_df = get_latest_per_key(feed_df, "number", ["extracted_at", *WELL_MEASURES])
    joined_df = lookup_join(
        wells.rows.withColumn("number", wells.key("asset_number")), latest_df, "number"
    )

    interest_exprs = {
        f"{measure}_calc": coalesce(measure, f"{measure}_calc")
        for measure in WELL_MEASURES
    }
    written_df = staging.write_copy(
        "asset",
        joined_df.withColumns(interest_exprs).select(wells.rows.columns),
        output,
    )
    return detect_changes(written_df, wells.rows, "asset_id", list(interest_exprs))


def upsert_owners(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the accounting feed into a copy of the owner table, inserting new owners and updating changed names.

    Returns every written owner with its ``outcome``: 'kept', 'updated' or 'inserted'.
    """
    staging = open_staging(spark, source)
    output = output or new_scratch_path(spark, "repair")
    owners = staging["land_owner"]
    owners_df = owners.rows.withColumn("number", owners.key("owner_number"))
    latest_df = get_latest_owners(staging).selectExpr(
        "number", "owner_name AS sent_name"
    )

    joined = owners.with_rows(lookup_join(owners_df, latest_df, "number"))
    is_unchanged = isnull("sent_name") | (
        joined.key("sent_name") == joined.key("owner_name")
    )
    updated_df = joined.rows.withColumn(
        "owner_name", when(is_unchanged, col("owner_name")).otherwise(col("sent_name"))
    )
    new_owners_df = latest_df.join(
        owners_df.select("number").distinct(), "number", "anti"
    ).toDF("owner_number", "owner_name")
    merged_df = union_all(
        [
            updated_df,
            assign_new_ids(new_owners_df, "owner_number", owners_df, "owner_id"),
        ]
    )
    written_df = staging.write_copy(
        "land_owner", merged_df.select(owners.rows.columns), output
    )

    original_df = owners_df.selectExpr(
        "owner_id", "owner_id AS old_owner_id", "owner_name AS old_name"
    )
    outcome = first_case(
        [
            (isnull("old_owner_id"), "inserted"),
            (equal_null("owner_name", "old_name"), "kept"),
        ],
        "updated",
    )
    return written_df.join(original_df, "owner_id", "left").select(
        "old_owner_id",
        owners.key("owner_number").alias("owner_number"),
        "owner_name",
        outcome.alias("outcome"),
    )
