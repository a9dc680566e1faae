"""Plausibility checks for values and records that pass the audit but cannot be correct."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, lit, stack, when, year

from loadproof.functions import or_zero
from loadproof.land.layout import Source, open_staging
from loadproof.land.rules import (
    LESSOR_LINE_FILTER,
    RECIPROCAL_LINK_CHECK,
    PAYMENT_FILTER,
    TRACT_ACRES,
    WELL_MEASURES,
)
from loadproof.operators.duplicates import NoDuplicates
from loadproof.operators.joins import union_all
from loadproof.operators.relation_checks import join_aggregates
from loadproof.session import map_parallel

# Legacy systems use dates in these years as placeholders for 'unknown' and 'never'.
UNKNOWN_YEAR, NEVER_YEAR = 1900, 2099

# Maps each well header interest (<name>_calc) to the line-level share that should sum to it.
# The lines split after-payout net revenue by product; the header holds the oil value.
SUMMED_INTERESTS = {measure: measure for measure in WELL_MEASURES} | {
    "apo_nri": "apo_nri_oil"
}

# Shares are stored to eight decimal places, so rounding may overstate each line by this much.
_SHARE_PRECISION = Decimal("0.00000001")


def implausible_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return placeholder or impossible values that pass the audit because they are populated.

    Flags dates in or beyond a placeholder year, negative acreage, last call dates before the first call date,
    non-positive payment or payee amounts, and invalid yes/no values.
    """
    staging = open_staging(spark, source)
    provision = staging["provision"]

    def build_date_checks(*columns: str) -> list[tuple[str, str, Column]]:
        return [
            (
                name,
                "placeholder_date",
                ~year(name).between(UNKNOWN_YEAR + 1, NEVER_YEAR - 1),
            )
            for name in columns
        ]

    checks: dict[str, list[tuple[str, str, Column]]] = {
        "agreement": build_date_checks("expire_date_calc", "extended_exp_date_calc"),
        "agreement_tract": [
            (acres, "negative", col(acres) < 0) for acres in TRACT_ACRES
        ],
        "payee": [("payee_amount", "not_positive", col("payee_amount") <= 0)],
        "provision": [
            *build_date_checks("first_call_date", "last_call_date"),
            (
                "yes_no",
                "neither_yes_nor_no",
                ~provision.meets({"yes_no": ["YES", "NO"]}),
            ),
            (
                "last_call_date",
                "before_first_call",
                col("last_call_date") < col("first_call_date"),
            ),
            (
                "provision_amount",
                "not_positive",
                provision.meets(PAYMENT_FILTER) & (col("provision_amount") <= 0),
            ),
        ],
    }

    def check_table(name: str) -> DataFrame:
        stack_args = [
            expr
            for column, problem, condition in checks[name]
            for expr in (
                lit(column),
                when(condition, problem),
                col(column).cast("string"),
            )
        ]
        unpivoted = stack(lit(len(checks[name])), *stack_args).alias(
            "column_name", "problem", "value"
        )
        table = staging[name]
        return table.rows.select(
            lit(name).alias("table_name"), table.record_id.alias("record_id"), unpivoted
        )

    return union_all(map_parallel(spark, check_table, checks)).where(
        "problem IS NOT NULL"
    )


def reloaded_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return interest lines, payees and links that duplicate an earlier record under a new id.

    These duplicates double-count shares and payments. ``kept_id`` identifies the first matching record.
    """
    staging = open_staging(spark, source)

    def find_duplicates(name: str) -> DataFrame:
        table = staging[name]
        dedup_columns = [
            column
            for column in table.rows.columns
            if column not in (table.id_column, "extracted_at")
        ]
        duplicates = NoDuplicates(
            dedup_columns, sentinels=RECIPROCAL_LINK_CHECK.sentinels
        ).surplus(table)
        return duplicates.select(lit(name).alias("table_name"), "record_id", "kept_id")

    return union_all(
        map_parallel(spark, find_duplicates, ["tract_doi", "payee", "cross_reference"])
    )


def oversubscribed_tracts(spark: SparkSession, source: Source) -> DataFrame:
    """Return tracts whose lessor shares sum to more than 100%, which would cause overpayment."""
    staging = open_staging(spark, source)
    lessors = staging["tract_doi"].only(LESSOR_LINE_FILTER)
    aggregates = {"lessor_lines": count("*"), "lessor_share": F.sum("interest_decimal")}
    tracts = join_aggregates(
        staging["agreement_tract"], lessors, "agreement_tract_id", aggregates, "inner"
    )
    oversubscribed = tracts.where(
        col("lessor_share") - 1 > col("lessor_lines") * _SHARE_PRECISION
    )
    return oversubscribed.select("agreement_tract_id", "agreement_id", *aggregates)


def well_header_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Return well header interests that differ from the sum of their interest lines, treating nulls as 0.

    The audit compares the header with accounting, so it misses errors in the underlying lines. A well with
    no lines has a line total of 0.
    """
    wells = open_staging(spark, source).table("asset")

    def sum_lines(name: str) -> Column:
        def add_share(acc: Column, share: Column) -> Column:
            return (acc + or_zero(share)).cast("decimal(28,8)")

        return or_zero(
            aggregate(f"interests.{name}", lit(0).cast("decimal(28,8)"), add_share)
        )

    stack_args = [
        expr
        for measure, share in SUMMED_INTERESTS.items()
        for expr in (lit(measure), or_zero(f"{measure}_calc"), sum_lines(share))
    ]
    unpivoted = stack(lit(len(SUMMED_INTERESTS)), *stack_args).alias(
        "measure", "header_value", "line_total"
    )
    return wells.select("asset_id", unpivoted).where("header_value != line_total")
