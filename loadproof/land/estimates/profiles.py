"""Data profiles that summarize a load before, or faster than, a full audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    percentile_approx,
    struct,
    when,
)

from loadproof.functions import distinct_sketch, merged_estimate
from loadproof.land.layout import RECORD_TABLES, Source, open_staging
from loadproof.land.triage.causes import find_unbalanced_provisions
from loadproof.operators.joins import lookup_join, union_all
from loadproof.operators.profile import find_frequent_values, count_missing_values
from loadproof.session import map_parallel

_OWNER_TABLE = "land_owner"
_TABLES_WITH_OWNER_NUMBERS = ["tract_doi", "payee", "acctg_feed", _OWNER_TABLE]
_QUANTILES = {"gap_p50": 0.5, "gap_p90": 0.9, "gap_p99": 0.99}


def missing_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls and blanks in every staging column; required-field checks do not catch blanks."""
    staging = open_staging(spark, source)

    def profile_table(table: str) -> DataFrame:
        return count_missing_values(staging.table(table)).select(
            lit(table).alias("table_name"), "*"
        )

    return union_all(map_parallel(spark, profile_table, RECORD_TABLES))


def approx_frequent_owner_numbers(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find frequent owner numbers on interest lines, typically the client's companies and placeholders."""
    interest_lines = open_staging(spark, source)["tract_doi"]
    return find_frequent_values(
        interest_lines.rows, interest_lines.key("owner_number"), share
    ).toDF("owner_number", "approx_lines")


def approx_owner_number_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct owner number count of each table, and of its union with the owner table.

    The union count minus the owner table's count estimates how many owner numbers were not loaded. Each
    table is scanned once and only its sketch is shuffled.
    """
    staging = open_staging(spark, source)
    owner_number = staging[_OWNER_TABLE].key("owner_number")
    agg_exprs = [
        count(owner_number).alias("filled_rows"),
        distinct_sketch(owner_number).alias("numbers"),
    ]

    def build_sketch(table: str) -> DataFrame:
        # Replicate the owner table's sketch so it can be merged with every table's sketch.
        target_tables = _TABLES_WITH_OWNER_NUMBERS if table == _OWNER_TABLE else [table]
        totals_df = staging.table(table).agg(*agg_exprs)
        return totals_df.select(
            "*",
            lit(table).alias("origin"),
            explode(lit(target_tables)).alias("table_name"),
        )

    is_same_table = col("origin") == col("table_name")
    sketches_df = union_all(
        map_parallel(spark, build_sketch, _TABLES_WITH_OWNER_NUMBERS)
    )
    return sketches_df.groupBy("table_name").agg(
        F.max(when(is_same_table, col("filled_rows"))).alias("filled_rows"),
        merged_estimate(when(is_same_table, col("numbers"))).alias("distinct_numbers"),
        merged_estimate("numbers").alias("with_owner_table"),
    )


def approx_imbalance_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate payee imbalance quantiles per provision type, to distinguish rounding from real errors."""
    staging = open_staging(spark, source)
    # Wrap the join key in a struct to make the join null-safe.
    type_key = struct(
        staging["provision"].key("provision_type_code").alias("provision_type_code")
    ).alias("kind")
    gaps_df = find_unbalanced_provisions(staging).select(
        type_key, F.abs("difference").alias("gap")
    )
    gap_double = col("gap").cast("double")
    quantiles_df = gaps_df.groupBy("kind").agg(
        percentile_approx(gap_double, list(_QUANTILES.values())).alias("at")
    )
    # percentile_approx works on doubles, so a second pass recovers the exact decimal gap for each quantile.
    quantile_exprs = [
        F.min(when(gap_double == col("at")[i], col("gap"))).alias(name)
        for i, name in enumerate(_QUANTILES)
    ]
    summary_df = (
        lookup_join(gaps_df, quantiles_df, "kind", "inner")
        .groupBy("kind")
        .agg(
            count("*").alias("unbalanced_count"),
            *quantile_exprs,
            F.max("gap").alias("max_gap")
        )
    )
    return summary_df.select("kind.*", "unbalanced_count", *_QUANTILES, "max_gap")
