"""Fill missing values with the audit's recommended defaults or a client's configured defaults."""

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    transform,
)

from loadproof.functions import all_set
from loadproof.land.layout import Source, open_staging
from loadproof.operators.joins import union_all
from loadproof.operators.merge import detect_changes, update_where, assign_new_ids
from loadproof.plans.rule_file import from_options, read_toml
from loadproof.plans.waivers import CLIENT_SECTIONS
from loadproof.sources.staging import Staging
from loadproof.sources.storage import new_scratch_path

DEFAULT_CONVEYED_DECIMAL = 1
DEFAULT_ALLOCATION_FACTOR = 100

EXAMPLE_CLIENT_CONFIG = Path(__file__).parents[1] / "audit" / "example_client.toml"


@dataclass(frozen=True)
class ClientDefaults:
    """The ``[defaults]`` section of a client's configuration."""

    paid_by_code: str
    jib_category_code: str
    bill_to_number: str
    payment_method_code: str

    def fill(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Replace nulls in ``columns`` with the client's defaults."""
        return df.fillna({name: getattr(self, name) for name in columns})


def _share_literal(value: int) -> Column:
    return lit(value).cast("decimal(18,8)")


def _build_interest_line_defaults() -> dict[str, Column]:
    return {
        "billing_decimal": coalesce("billing_decimal", "interest_decimal"),
        "conveyed_decimal": coalesce(
            "conveyed_decimal", _share_literal(DEFAULT_CONVEYED_DECIMAL)
        ),
    }


def _with_default_allocation(tract: Column) -> Column:
    factor = coalesce(
        tract["allocation_factor"], _share_literal(DEFAULT_ALLOCATION_FACTOR)
    )
    return tract.withField("allocation_factor", factor)


def apply_defaults(staging: Staging, output: str) -> Staging:
    """Write the interest lines and units with defaults applied, and return a `Staging` that reads those copies."""
    fixed_tables = {
        "tract_doi": staging.table("tract_doi").withColumns(
            _build_interest_line_defaults()
        ),
        "land_area": staging.table("land_area").withColumn(
            "tracts", transform("tracts", _with_default_allocation)
        ),
    }
    return staging.write_copies(fixed_tables, output)


def fix_doi_defaults(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a copy of the interest lines with missing billing and conveyed decimals filled.

    A billing decimal defaults to the line's interest decimal and a conveyed decimal to 1. Returns both
    decimals of every line as written, with a ``changed`` flag.
    """
    staging = open_staging(spark, source)
    output = output or new_scratch_path(spark, "repair")
    lines_df = staging.table("tract_doi")
    defaults = _build_interest_line_defaults()
    written_df = staging.write_copy("tract_doi", lines_df.withColumns(defaults), output)
    return detect_changes(
        written_df, lines_df.where(~all_set(defaults)), "doi_id", list(defaults)
    )


def fix_client_defaults(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    configuration: str | Path = EXAMPLE_CLIENT_CONFIG
) -> DataFrame:
    """Fill missing payers, billing categories, bill-tos and payment methods with a client's configured defaults.

    Writes copies of the provisions and payees. Only nulls count as missing. A provision with no non-null bill-to id
    gets a default bill-to with a new id. Returns those fields for every written record, with a ``changed`` flag.
    """
    staging = open_staging(spark, source)
    output = output or new_scratch_path(spark, "repair")
    defaults = from_options(
        ClientDefaults, read_toml(configuration, CLIENT_SECTIONS).get("defaults", {})
    )
    provisions_df = staging.table("provision")
    payees_df = staging.table("payee")
    provision_cols = ["paid_by_code", "jib_category_code"]
    payee_cols = ["payment_method_code"]
    bill_to = expr(
        "get(filter(bill_tos, element -> element.bill_to_id IS NOT NULL), 0)"
    )

    def add_default_bill_to(df: DataFrame) -> DataFrame:
        with_ids_df = assign_new_ids(
            df, "provision_id", staging["bill_to"].rows, "bill_to_id"
        )
        new_bill_tos = array(
            struct("bill_to_id", lit(defaults.bill_to_number).alias("bill_to_number"))
        )
        return with_ids_df.withColumn(
            "bill_tos", coalesce(concat("bill_tos", new_bill_tos), new_bill_tos)
        )

    with_bill_to_df = update_where(provisions_df, bill_to.isNull(), add_default_bill_to)
    fixed_tables = {
        "provision": defaults.fill(with_bill_to_df, provision_cols),
        "payee": defaults.fill(payees_df, payee_cols),
    }
    fixed_staging = staging.write_copies(fixed_tables, output)

    def build_report(
        table: str, required_cols: list[Column | str], report_cols: list[Column | str]
    ) -> DataFrame:
        id_column = staging[table].id_column
        changed_df = (
            staging.table(table)
            .where(~all_set(required_cols))
            .select(id_column, lit(True).alias("changed"))
        )
        flagged_df = (
            fixed_staging.table(table)
            .join(changed_df, id_column, "left")
            .fillna({"changed": False})
        )
        return flagged_df.select(
            lit(table).alias("table_name"),
            col(id_column).alias("record_id"),
            *report_cols,
            "changed"
        )

    bill_to_number = bill_to["bill_to_number"].alias("bill_to_number")
    report_df = union_all(
        [
            build_report(
                "provision",
                [*provision_cols, bill_to],
                [*provision_cols, bill_to_number],
            ),
            build_report("payee", payee_cols, payee_cols),
        ]
    )
    return report_df.select(
        "table_name",
        "record_id",
        *provision_cols,
        "bill_to_number",
        *payee_cols,
        "changed"
    )
