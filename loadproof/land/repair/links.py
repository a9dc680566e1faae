"""Repairs that update the cross reference table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, when

from loadproof.functions import any_of, or_zero
from loadproof.land.layout import WELL_END, Source, open_staging
from loadproof.land.rules import WELL_TRACT_DUPLICATE_CHECK, RECIPROCAL_LINK_CHECK
from loadproof.operators.joins import lookup_join
from loadproof.operators.merge import update_where, assign_new_ids
from loadproof.sources.storage import materialize, new_scratch_path


def fix_one_way_links(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a copy of the cross references with a reverse link inserted for every one-way link.

    Returns the inserted links, each with the id of the link that it reverses. Duplicate links produce a single
    reverse link, and links missing a type code or an entity id are skipped.
    """
    staging = open_staging(spark, source)
    links = staging["cross_reference"]
    reverse_links_df = materialize(
        RECIPROCAL_LINK_CHECK.missing_reverses(links), "reverses"
    )
    new_links_df = assign_new_ids(
        reverse_links_df, "source_id", links.rows, "cross_reference_id"
    ).drop("source_id")
    staging.write_copy(
        "cross_reference",
        links.rows.unionByName(new_links_df),
        output or new_scratch_path(spark, "repair"),
    )
    return reverse_links_df


def fix_asset_tract_duplicates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate well tracts, keeping the first in each group, and remap cross references to the retained tract.

    Writes both tables, and returns each removed tract with the number of link endpoints that were remapped.
    """
    staging = open_staging(spark, source)
    output = output or new_scratch_path(spark, "repair")
    links = staging["cross_reference"]
    duplicates_df = WELL_TRACT_DUPLICATE_CHECK.surplus(staging["asset_tract"])
    removed_df = materialize(
        duplicates_df.selectExpr("record_id AS asset_tract_id", "kept_id"),
        "removed-tracts",
    )
    well_tract_id_exprs = {
        f"{side}_tract_id": when(
            links.meets({f"{side}_type_code": WELL_END}), col(f"{side}_tract_id")
        )
        for side in ("parent", "child")
    }

    def remap_tract_ids(df: DataFrame) -> DataFrame:
        for column, well_tract_id in well_tract_id_exprs.items():
            joined_df = lookup_join(
                df.withColumn("asset_tract_id", well_tract_id),
                removed_df,
                "asset_tract_id",
            )
            df = joined_df.withColumn(column, coalesce("kept_id", column)).drop(
                "asset_tract_id", "kept_id"
            )
        return df

    fixed_tables = {
        "asset_tract": staging.table("asset_tract").join(
            removed_df, "asset_tract_id", "anti"
        ),
        "cross_reference": update_where(
            links.rows,
            any_of(map(isnotnull, well_tract_id_exprs.values())),
            remap_tract_ids,
        ),
    }
    staging.write_copies(fixed_tables, output)

    endpoints_df = links.rows.select(
        explode(array(*well_tract_id_exprs.values())).alias("asset_tract_id")
    )
    counts_df = removed_df.join(
        endpoints_df.groupBy("asset_tract_id").count(), "asset_tract_id", "left"
    )
    return counts_df.select(
        "asset_tract_id", "kept_id", or_zero("count").alias("link_ends_moved")
    )
