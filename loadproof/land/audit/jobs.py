"""Jobs that run the land audit.

Jobs that write results take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loadproof.land.layout import SEPARATE_LAYOUT, Source, open_staging
from loadproof.land.repair.defaults import EXAMPLE_CLIENT_CONFIG, apply_defaults
from loadproof.land.rules import LAND_RULES, SEPARATE_TABLE_RULES
from loadproof.operators.findings import FINDING_COLUMNS, OPEN_STATUSES
from loadproof.operators.summaries import compare_runs, count_failures_per_record
from loadproof.plans.audit import (
    export_findings,
    export_report,
    select_report_metrics,
    run_audit,
)
from loadproof.plans.log import AuditLog
from loadproof.plans.waivers import read_waivers, count_waivers, apply_waivers
from loadproof.sources.staging import Sources, Staging
from loadproof.sources.storage import join_path, materialize, new_scratch_path

# Checklist items that cannot be resolved until the client's lookup lists are loaded.
SETUP_CHECKLISTS = (
    "company_loaded",
    "basin_loaded",
    "hierarchy_loaded",
    "document_review",
    "basin_has_formation",
    "hierarchy_basin",
    "agreement_codes",
    "tract_landgrid",
    "doi_interest_type",
    "doi_company_code",
)


def load_staging(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the staging tables and count the rows of each input, as an initial check of a load."""
    return open_staging(spark, source).validate().row_counts()


def migration_audit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    all_checks: bool = False,
    accounting: bool = True,
) -> DataFrame:
    """Run every check, write the log, the side findings and the report, and return the report for sign-off.

    Args:
        all_checks: also log the four side checks, so that their failures appear in the report.
        accounting: set to False for a client without an accounting integration; its feeds are treated as empty.
    """
    staging = open_staging(spark, source)
    return run_audit(
        LAND_RULES.logging_everything() if all_checks else LAND_RULES,
        staging if accounting else staging.without("acctg_feed"),
        output or new_scratch_path(spark, "audit"),
    )


def migration_audit_all_checks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run an audit that also logs the payee-total and billing checks, and return its report metrics."""
    return select_report_metrics(
        migration_audit(spark, source, output, all_checks=True)
    )


def migration_audit_without_accounting(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run an audit for a client without accounting feeds, and return its report metrics."""
    return select_report_metrics(
        migration_audit(spark, source, output, accounting=False)
    )


def audit_separate_tables(
    spark: SparkSession, table_sources: Sources, output: str
) -> DataFrame:
    """Run the equivalent of `migration_audit` on 24 separate flat input tables, given the location of each.

    Unit tracts and well interests are checked even if their parent is missing.
    """
    return run_audit(
        SEPARATE_TABLE_RULES,
        Staging(spark, SEPARATE_LAYOUT, sources=table_sources),
        output,
    )


def export_review_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the audit, export the full report as a single CSV file for reviewers, and return the exported rows."""
    output = output or new_scratch_path(spark, "audit")
    return export_report(migration_audit(spark, source, output), output)


def audit_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the record-level log of the 50 logged checks, with review metadata, and return its rows."""
    log = AuditLog(spark, output or new_scratch_path(spark, "audit"))
    log.write(LAND_RULES, open_staging(spark, source))
    return log.read()


def audit_restart_after_stop(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    areas_before_stop: int = 7,
) -> DataFrame:
    """Simulate a restart: write part of the log, resume the audit, and summarize the completed log."""
    output = output or new_scratch_path(spark, "audit")
    first_areas = LAND_RULES.logged().areas[:areas_before_stop]
    AuditLog(spark, output).write(
        LAND_RULES, open_staging(spark, source), areas=first_areas
    )
    return (
        audit_log(spark, source, output)
        .groupBy("area", "checklist", "status")
        .agg(
            count("*").alias("row_count"),
            F.min("record_id").alias("lowest_record_id"),
            F.max("record_id").alias("highest_record_id"),
        )
    )


def audit_rerun_after_fixes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the audit, rerun it on a copy with the recommended defaults applied, and report the resolved failures.

    The second log overwrites the first, and the fixed tables are written to the ``fixed`` folder.
    """
    staging = open_staging(spark, source)
    output = output or new_scratch_path(spark, "audit")
    failures_before = materialize(
        count_failures_per_record(audit_log(spark, staging, output)), "failures-before"
    )
    fixed_staging = apply_defaults(staging, join_path(output, "fixed"))
    return compare_runs(
        failures_before,
        count_failures_per_record(audit_log(spark, fixed_staging, output)),
    )


def audit_before_setup(spark: SparkSession, source: Source) -> DataFrame:
    """Show which checks are blocked in a partial load that is missing its lookup lists."""
    staging = open_staging(spark, source).without("setup_list")
    return (
        LAND_RULES.select(*SETUP_CHECKLISTS)
        .findings(staging)
        .groupBy("area", "checklist", "status", "message")
        .agg(
            F.sum("copies").alias("row_count"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def audit_with_client_waivers(
    spark: SparkSession,
    source: Source,
    *,
    configuration: str | Path = EXAMPLE_CLIENT_CONFIG,
) -> DataFrame:
    """Count the passed, waived and failed findings for provisions and payees after applying a client's waivers."""
    rule_pack = apply_waivers(LAND_RULES, read_waivers(configuration))
    return count_waivers(
        rule_pack.in_areas("AgreementProvision", "AgreementPayee").findings(
            open_staging(spark, source)
        )
    )


def export_open_findings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Export the FAIL and CHECK findings as CSV files for review, and return the exported findings.

    Passing findings, which make up most of a log, are never written. To export an existing log, use
    `loadproof.plans.audit.export_log`.
    """
    staging = open_staging(spark, source)
    output = output or new_scratch_path(spark, "audit")
    return export_findings(LAND_RULES.logged(), staging, output, statuses).select(
        *FINDING_COLUMNS
    )
