"""Promote ready agreements from staging to production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadproof.land.layout import RECORD_TABLES, Source, open_staging
from loadproof.land.triage.rollups import agreement_readiness
from loadproof.operators.joins import lookup_join, filter_by_keys, union_all
from loadproof.session import map_parallel
from loadproof.sources.storage import (
    join_path,
    materialize,
    new_scratch_path,
    write_text,
)

STATE_FILE = "_PROMOTION"

# An agreement's descendant tables, as (child, grandchild) pairs.
_CHILD_TABLE_CHAINS = [("agreement_tract", "tract_doi"), ("provision", "payee")]


def promote_ready_agreements(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy each ready agreement with its tracts, interest lines, provisions and payees; skip the others entirely.

    The five tables in ``output`` overwrite any previous promotion, and are consistent with each other only
    while the ``_PROMOTION`` state file there reads 'complete'. Returns every promoted record.
    """
    staging, output = open_staging(spark, source), output or new_scratch_path(
        spark, "production"
    )

    def promote_table(table: str, parent_df: DataFrame, join_key: str) -> DataFrame:
        return staging.write_copy(
            table, filter_by_keys(staging.table(table), parent_df, join_key), output
        )

    def promote_chain(tables: tuple[str, str]) -> DataFrame:
        child_table, grandchild_table = tables
        join_key = RECORD_TABLES[child_table]
        child_df = promote_table(child_table, ready_ids_df, "agreement_id")
        grandchild_df = lookup_join(
            promote_table(grandchild_table, child_df, join_key),
            child_df.select(join_key, "agreement_id"),
            join_key,
            "inner",
        )
        return _select_record_keys(child_table, child_df).unionByName(
            _select_record_keys(grandchild_table, grandchild_df)
        )

    # Materialize the ready ids first, so an error while running the checks leaves the previous promotion intact.
    ready_ids_df = materialize(
        agreement_readiness(spark, staging).where("ready").select("agreement_id"),
        "ready",
    )
    staging.require_apart(output)
    write_text(spark, join_path(output, STATE_FILE), "incomplete")
    agreements_df = promote_table("agreement", ready_ids_df, "agreement_id")
    descendant_dfs = map_parallel(spark, promote_chain, _CHILD_TABLE_CHAINS)
    write_text(spark, join_path(output, STATE_FILE), "complete")
    return union_all([_select_record_keys("agreement", agreements_df), *descendant_dfs])


def _select_record_keys(table: str, df: DataFrame) -> DataFrame:
    return df.select(
        lit(table).alias("table_name"),
        col(RECORD_TABLES[table]).alias("record_id"),
        "agreement_id",
    )
