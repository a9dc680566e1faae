"""Entity resolution for renumbered and duplicate owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loadproof.land.layout import Source, open_staging
from loadproof.operators.graph import connected_components
from loadproof.operators.joins import lookup_join, pair_up
from loadproof.operators.similarity import find_similar_pairs
from loadproof.operators.table import Table
from loadproof.session import map_parallel
from loadproof.sources.storage import materialize


def _normalize_owners(owners: Table) -> DataFrame:
    return owners.rows.select(
        owners.record_id.alias("owner_id"),
        owners.key("owner_number").alias("number"),
        owners.key("owner_name").alias("name"),
    )


def owner_match_candidates(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match staged and accounting owners by name where their numbers have no match on the other side.

    Returns every pair whose names are within edit distance ``max_edits``. These are likely renumbered owners.
    """
    staging = open_staging(spark, source)
    staged_owners = _normalize_owners(staging["land_owner"])
    feed_owners = _normalize_owners(staging["owner_feed"]).where("number IS NOT NULL")

    def find_unmatched(sides: tuple[DataFrame, DataFrame]) -> DataFrame:
        left, right = sides
        unmatched = lookup_join(
            left.where("name != ''"),
            right.select("number").distinct(),
            "number",
            "anti",
        )
        return materialize(
            unmatched.withColumnRenamed("name", "text").distinct(), "unmatched-owners"
        )

    staged_only, feed_only = map_parallel(
        spark,
        find_unmatched,
        [(staged_owners, feed_owners), (feed_owners, staged_owners)],
    )
    similar_names = materialize(
        find_similar_pairs(staged_only, feed_only, max_edits), "near-names"
    )
    pairs = pair_up(
        similar_names,
        staged_only.selectExpr("owner_id", "text AS left_text"),
        "left_text",
    )
    pairs = pair_up(
        pairs,
        feed_only.selectExpr("number AS feed_owner_number", "text AS right_text"),
        "right_text",
    )
    return pairs.groupBy("owner_id", "feed_owner_number").agg(
        F.min("distance").alias("distance")
    )


def duplicate_owner_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group owner records that are connected, directly or transitively, by a shared number or name."""
    owners = _normalize_owners(open_staging(spark, source)["land_owner"])
    match_keys = owners.unpivot("owner_id", ["number", "name"], "kind", "value").where(
        "value != ''"
    )
    # Link each owner to the minimum owner_id with the same value to connect the group without generating all pairs.
    key_stats = match_keys.groupBy("kind", "value").agg(
        F.min("owner_id").alias("dst"), count("*").alias("owners")
    )
    edges = lookup_join(
        match_keys, key_stats.where("owners > 1"), ["kind", "value"], "inner"
    ).selectExpr("owner_id AS src", "dst")

    members = connected_components(edges.where("src != dst")).withColumnRenamed(
        "node", "owner_id"
    )
    groups = members.groupBy("component").agg(
        F.min("owner_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, "component", "inner").select(
        "owner_id", "group_id", "group_size"
    )
