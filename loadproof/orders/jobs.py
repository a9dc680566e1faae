"""Jobs for the orders audit. Rules are defined in ``rules.toml`` and use the same operators as the land audit."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadproof.plans.audit import audit_with_rule_file, select_report_metrics
from loadproof.plans.rule_file import read_rule_file
from loadproof.sources.staging import Staging
from loadproof.sources.storage import new_scratch_path

ORDER_RULES_PATH = Path(__file__).with_name("rules.toml")


def _run_checklists(spark: SparkSession, folder: str, *checklists: str) -> DataFrame:
    layout, pack = read_rule_file(ORDER_RULES_PATH)
    return pack.select(*checklists).log_rows(Staging(spark, layout, folder))


def check_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Run row-level checks on order lines: fields, ship date, supplier, rates and returns."""
    checklists = [
        "line_fields",
        "line_ship_date",
        "line_supplier",
        "line_tax",
        "line_rate_cap",
        "line_open_return",
    ]
    return _run_checklists(spark, folder, *checklists)


def check_order_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity and status consistency across customers, orders and order lines."""
    return _run_checklists(
        spark,
        folder,
        "customer_has_order",
        "order_customer",
        "order_line_roles",
        "line_status_pair",
    )


def check_order_totals_and_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each order's total equals the sum of its lines and that it has no duplicate line numbers."""
    return _run_checklists(spark, folder, "order_total", "line_duplicates")


def order_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all rules in the rule file, write the log and report, and return the report metrics."""
    return select_report_metrics(
        audit_with_rule_file(
            spark, ORDER_RULES_PATH, folder, output or new_scratch_path(spark, "audit")
        )
    )
