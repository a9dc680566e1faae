"""Failure counts aggregated by agreement, unit or owner.

Each table is read once with a flag for its failing records, and the flags are counted per parent before any join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from loadproof.functions import all_of, or_zero
from loadproof.land.layout import Source, open_staging
from loadproof.land.rules import LAND_RULES, SINGLE_LINE_CHECKS
from loadproof.operators.joins import lookup_join, union_all
from loadproof.session import map_parallel
from loadproof.sources.staging import Staging

# The audit area under which each table's findings are reported.
_AREA_BY_TABLE = {
    "agreement": "Agreement",
    "agreement_tract": "AgreementTract",
    "tract_doi": "AgreementTractDOI",
    "provision": "AgreementProvision",
    "payee": "AgreementPayee",
    "asset": "Asset",
}


def _flag_failed_records(staging: Staging, *tables: str) -> list[DataFrame]:
    """Return each table with a ``fails`` column that flags records failing any check in the table's area."""
    return map_parallel(
        staging.spark,
        lambda t: LAND_RULES.in_areas(_AREA_BY_TABLE[t]).flag_failures(staging, t),
        tables,
    )


def _sum_by_key(dfs: list[DataFrame], key: str) -> DataFrame:
    """Union the DataFrames and sum every non-key column by key, replacing null sums with 0."""
    df = union_all(dfs)
    return df.groupBy(key).agg(
        *(or_zero(F.sum(name)).alias(name) for name in df.columns if name != key)
    )


def agreement_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Count each agreement's failing tracts, lines, provisions and payees, and flag whether it can go live.

    Includes side checks and excludes CHECK findings. Orphan records with no agreement are not counted.
    """
    agreements, tracts, lines, provisions, payees = _flag_failed_records(
        open_staging(spark, source),
        "agreement",
        "agreement_tract",
        "tract_doi",
        "provision",
        "payee",
    )

    def count_failures(
        children: DataFrame, grandchildren: DataFrame, key: str, aliases: list[str]
    ) -> DataFrame:
        subtotals = grandchildren.where("fails").groupBy(key).count()
        totals = (
            children.join(subtotals, key, "left")
            .groupBy("agreement_id")
            .agg(count_if("fails"), F.sum("count"))
        )
        return totals.toDF("agreement_id", *aliases)

    count_columns = [
        "failing_tracts",
        "failing_lines",
        "failing_provisions",
        "failing_payees",
    ]
    summary = (
        agreements.selectExpr("agreement_id", "fails AS agreement_fails")
        .join(
            count_failures(tracts, lines, "agreement_tract_id", count_columns[:2]),
            "agreement_id",
            "left",
        )
        .join(
            count_failures(provisions, payees, "provision_id", count_columns[2:]),
            "agreement_id",
            "left",
        )
        .fillna(0, count_columns)
    )
    return summary.withColumn(
        "ready",
        ~col("agreement_fails") & all_of(col(name) == 0 for name in count_columns),
    )


def unit_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise failing tracts, acres and wells per unit, with the unit's hierarchy and basin ids.

    Tracts and wells that match no known unit are grouped into one extra row with null ids.
    """
    staging = open_staging(spark, source)
    tracts, wells = _flag_failed_records(staging, "agreement_tract", "asset")
    failing_acres = "if(fails, company_net_acres_calc, NULL) AS failing_net_acres"
    combined = union_all(
        [
            staging.table("land_area").selectExpr(
                "area_id", "area_id AS unit_id", "hierarchy_id"
            ),
            tracts.selectExpr(
                "area_id",
                "1 AS tract_count",
                "int(fails) AS failing_tracts",
                failing_acres,
            ),
            wells.selectExpr(
                "area_id", "1 AS well_count", "int(fails) AS failing_wells"
            ),
        ]
    )
    measures = [
        "tract_count",
        "failing_tracts",
        "failing_net_acres",
        "well_count",
        "failing_wells",
    ]
    sums = [or_zero(F.sum(name)).alias(name) for name in measures]
    per_area = combined.groupBy("area_id").agg(
        *(F.max(c).alias(c) for c in ("unit_id", "hierarchy_id")), *sums
    )
    per_unit = per_area.groupBy(col("unit_id").alias("area_id"), "hierarchy_id").agg(
        *sums
    )
    basins = staging["hierarchy"].rows.selectExpr(
        "setup_id AS hierarchy_id", "geo_basin_id"
    )
    return (
        lookup_join(per_unit, basins, "hierarchy_id")
        .withColumn("failing_net_acres", col("failing_net_acres").cast("decimal(28,8)"))
        .select("area_id", "hierarchy_id", "geo_basin_id", *measures)
    )


def owner_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise interest lines, failing lines and payees per owner number, and flag whether the owner was loaded."""
    staging = open_staging(spark, source)
    owner_key = staging["land_owner"].key("owner_number").alias("owner_number")
    one = lit(1)
    # Pre-aggregate by tract to count distinct tracts and avoid skew on the client's own owner numbers.
    per_tract = (
        staging.table("tract_doi")
        .groupBy(owner_key, col("agreement_tract_id").alias("tract"))
        .count()
    )
    failing_lines = (
        LAND_RULES.select(*SINGLE_LINE_CHECKS)
        .flag_failures(staging, "tract_doi")
        .where("fails")
    )
    metrics = [
        per_tract.selectExpr(
            "owner_number",
            "count AS interest_lines",
            "int(tract IS NOT NULL) AS tracts",
        ),
        failing_lines.select(owner_key, one.alias("failing_lines")),
        staging.table("payee").select(
            owner_key, one.alias("payees"), col("payee_amount").alias("payee_total")
        ),
        staging.table("land_owner").select(owner_key, one.alias("loaded")),
    ]
    referenced = _sum_by_key(metrics, "owner_number").where(
        "owner_number IS NOT NULL AND interest_lines + payees > 0"
    )
    return referenced.withColumn("loaded", col("loaded") > 0)
