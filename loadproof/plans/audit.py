"""The audit job: run a rule pack against a staging area to produce a log, side findings and a report."""

from collections.abc import Sequence
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from loadproof.operators.findings import OPEN_STATUSES, filter_by_status
from loadproof.operators.report import REPORT_KEY, REPORT_METRICS, build_review_report
from loadproof.plans.log import LOG_TYPES, AuditLog, utc_now, add_review_columns
from loadproof.plans.rule_file import read_rule_file, validate_rules
from loadproof.plans.rules import RulePack
from loadproof.plans.run_state import require_complete, running
from loadproof.session import map_parallel, run_parallel
from loadproof.sources.csv_files import read_csv, write_csv
from loadproof.sources.staging import Staging
from loadproof.sources.storage import (
    MARK_SUCCESS_KEY,
    join_path,
    empty_table,
    write_table,
)

REPORT_COLUMNS = (
    *REPORT_KEY,
    "guidance",
    "reviewed",
    "reviewer_initials",
    "reviewed_at",
    *REPORT_METRICS,
    "analyst_comments",
)
_REPORT_TYPES = LOG_TYPES | {
    "message_digest": "string",
    "failed_count": "bigint",
    "example_ids": "string",
}


def run_audit(pack: RulePack, staging: Staging, output: str) -> DataFrame:
    """Audit a staging area and return the stored review report, sorted by area and checklist.

    Overwrites three tables in ``output``: ``log``, ``side_findings`` and ``report``. All staging tables
    are validated before anything is written, and none is modified. The previous report is truncated
    first, so if the job is interrupted, no report can be read or signed off until the same call is
    rerun to completion.
    """
    spark = staging.spark
    log = AuditLog(staging.spark, output)
    side_findings_path = join_path(output, "side_findings")
    for path in (log.location, side_findings_path, join_path(output, "report")):
        staging.require_apart(path)
    pack.require_integer_ids(staging.validate())
    with running(spark, output):
        empty_report_df = empty_table(
            spark, ", ".join(f"{name} {_REPORT_TYPES[name]}" for name in REPORT_COLUMNS)
        )
        empty_report_df.write.option(MARK_SUCCESS_KEY, "false").parquet(
            join_path(output, "report"), mode="overwrite"
        )
        run_parallel(
            spark,
            lambda: log.write(pack, staging),
            lambda: write_table(
                pack.side_checks().log_rows(staging), side_findings_path
            ),
        )
        return write_report(spark, pack, output)


def audit_with_rule_file(
    spark: SparkSession, rule_file: str | Path, folder: str, output: str
) -> DataFrame:
    """Validate a client's rule file, then call `run_audit` on the tables in ``folder``."""
    layout, pack = read_rule_file(rule_file)
    validate_rules(spark, layout, pack)
    return run_audit(pack, Staging(spark, layout, folder), output)


def write_report(spark: SparkSession, pack: RulePack, output: str) -> DataFrame:
    """Build the report from the completed log in ``output``, write it there and return it sorted."""
    log = AuditLog(spark, output)
    report_df = add_review_columns(
        build_review_report(log.read()), pack.guidance, log.run_at
    ).select(*REPORT_COLUMNS)
    # The report has at most one row per rule, so write it as a single sorted file.
    stored_df = write_table(
        report_df.repartition(1).sortWithinPartitions(*REPORT_KEY),
        join_path(output, "report"),
    )
    return stored_df.orderBy(*REPORT_KEY)


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored report from ``output``. The audit must have completed."""
    require_complete(spark, output)
    return spark.read.parquet(join_path(output, "report"))


def export_report(report_df: DataFrame, output: str) -> DataFrame:
    """Export the full report as a single sorted CSV file for reviewers, then read it back.

    Writes to the ``report_export`` folder in ``output``, overwriting any previous export.
    """
    export_path = join_path(output, "report_export")
    export_df = report_df.select(*REPORT_COLUMNS)
    write_csv(export_df.repartition(1).sortWithinPartitions(*REPORT_KEY), export_path)
    return read_csv(report_df.sparkSession, export_path, export_df.schema).orderBy(
        *REPORT_KEY
    )


def select_report_metrics(report_df: DataFrame) -> DataFrame:
    """Select the report's key and metric columns, which depend only on the data."""
    return report_df.select(*REPORT_KEY, *REPORT_METRICS)


def export_log(
    log: DataFrame,
    output: str,
    statuses: Sequence[str] = OPEN_STATUSES,
    file_format: Literal["csv", "parquet"] = "csv",
) -> DataFrame:
    """Export log rows with the given statuses for review, then read them back.

    Writes to the ``export`` folder in ``output``, overwriting any previous export.
    """
    export_df = filter_by_status(log, statuses).select(
        [name for name in LOG_TYPES if name in log.columns]
    )
    export_path = join_path(output, "export")
    if file_format == "parquet":
        return write_table(export_df, export_path)
    write_csv(export_df, export_path)
    return read_csv(log.sparkSession, export_path, export_df.schema)


def export_findings(
    pack: RulePack, staging: Staging, output: str, statuses: Sequence[str]
) -> DataFrame:
    """Export findings directly to CSV, one folder per area. Like `export_log`, but needs no stored log."""
    spark = staging.spark
    export_path = join_path(output, "export")
    run_at = utc_now()
    staging.require_apart(export_path)
    empty_df = empty_table(
        spark,
        ", ".join(
            f"{name} {dtype}" for name, dtype in LOG_TYPES.items() if name != "log_id"
        ),
    )

    def build_area_findings(area: str) -> DataFrame:
        rules = pack.in_areas(area)
        return add_review_columns(
            rules.log_rows(staging, statuses), rules.guidance, run_at
        ).select(empty_df.columns)

    # Build all query plans before writing, so an invalid table or status leaves the previous export intact.
    findings_by_area = dict(
        zip(pack.areas, map_parallel(spark, build_area_findings, pack.areas))
    )
    write_csv(empty_df, export_path)
    map_parallel(
        spark,
        lambda area: write_csv(findings_by_area[area], join_path(export_path, area)),
        findings_by_area,
    )
    return read_csv(spark, export_path, empty_df.schema)
