"""Audit summaries for prioritizing fixes, built from a stored log or findings with a ``copies`` count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    ifnull,
    lit,
    size,
    struct,
    when,
)

from loadproof.functions import distinct_sketch, joined_names, merged_estimate, or_zero
from loadproof.operators.findings import (
    CHECK,
    FAIL,
    OPEN_STATUSES,
    PASS,
    count_status,
    ensure_copies_column,
    filter_by_status,
)
from loadproof.operators.joins import union_all
from loadproof.operators.ranking import with_row_numbers

ALL_AREAS = "ALL"


def status_counts(findings: DataFrame) -> DataFrame:
    """Count findings by area, checklist and status. The result is sufficient input for `build_scorecard`."""
    return (
        ensure_copies_column(findings)
        .groupBy("area", "checklist", "status")
        .agg(F.sum("copies").alias("copies"))
    )


def build_scorecard(findings: DataFrame) -> DataFrame:
    """Return status counts, checklist counts and whether failures block go-live, per area and for ALL."""
    status_columns = {"pass_count": PASS, "fail_count": FAIL, "check_count": CHECK}
    checklist_counts_df = (
        ensure_copies_column(findings)
        .groupBy("area", "checklist")
        .agg(
            *(
                count_status(status).alias(name)
                for name, status in status_columns.items()
            )
        )
    )
    is_open = col("fail_count") + col("check_count") > 0
    totals_df = checklist_counts_df.rollup("area").agg(
        *(F.sum(name).alias(name) for name in status_columns),
        size(collect_set("checklist")).cast("long").alias("checklists"),
        size(collect_set(when(is_open, col("checklist"))))
        .cast("long")
        .alias("open_checklists"),
    )
    return totals_df.withColumns(
        {"area": ifnull("area", lit(ALL_AREAS)), "blocked": col("fail_count") > 0}
    )


def message_counts(findings: DataFrame) -> DataFrame:
    """Rank each checklist's FAIL and CHECK messages by frequency."""
    counts_df = (
        filter_by_status(ensure_copies_column(findings), OPEN_STATUSES)
        .groupBy("checklist", "status", "message")
        .agg(
            F.sum("copies").alias("row_count"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    # Messages that include record values can be unique per failure, so a checklist can still be very large.
    order_by = [desc("row_count"), asc("message"), asc("status")]
    return with_row_numbers(counts_df, "checklist", order_by, "message_rank")


def worklist(findings: DataFrame) -> DataFrame:
    """Return one row per record with FAIL or CHECK findings, listing the checklist items it did not pass."""
    failed_checklists = collect_set(when(col("status") == FAIL, col("checklist")))
    return (
        filter_by_status(findings, OPEN_STATUSES)
        .where("record_id IS NOT NULL")
        .groupBy("area", "record_id")
        .agg(
            when(size(failed_checklists) > 0, FAIL)
            .otherwise(CHECK)
            .alias("worst_status"),
            size(failed_checklists).cast("long").alias("failed_checks"),
            joined_names("checklist").alias("checklists"),
        )
    )


def record_sketches(findings: DataFrame) -> DataFrame:
    """Return FAIL counts and cardinality sketches of checked and failing records per area, excluding null ids."""
    record_key = struct("area", "record_id")
    return (
        ensure_copies_column(findings)
        .where("record_id IS NOT NULL")
        .groupBy("area")
        .agg(
            count_status(FAIL).alias("failed_rows"),
            distinct_sketch(record_key).alias("checked"),
            distinct_sketch(when(col("status") == FAIL, record_key)).alias("failing"),
        )
    )


def estimate_record_counts(sketches_df: DataFrame) -> DataFrame:
    """Sum FAIL rows and estimate checked and failing record counts from `record_sketches`, per area and for ALL."""
    # A rollup of empty input has no grand total, so add a placeholder ALL row that does not affect the counts.
    placeholder_df = sketches_df.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_AREAS).alias("area")
    )
    exploded_df = sketches_df.withColumn("area", explode(array("area", lit(ALL_AREAS))))
    return (
        exploded_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("area")
        .agg(
            or_zero(F.sum("failed_rows")).alias("failed_rows"),
            merged_estimate("checked").alias("checked_records"),
            merged_estimate("failing").alias("failing_records"),
        )
    )


def count_failures_per_record(findings: DataFrame) -> DataFrame:
    """Count FAIL rows per area, checklist and record for `compare_runs`, keeping checklists with no failures."""
    failed_record_id = when(col("status") == FAIL, col("record_id")).alias("record_id")
    return (
        ensure_copies_column(findings)
        .groupBy("area", "checklist", failed_record_id)
        .agg(count_status(FAIL).alias("failed"))
    )


def compare_runs(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count each run's FAIL rows and the cleared records per checklist item, from two `count_failures_per_record` results."""
    combined_df = union_all(
        [
            before_df.withColumnRenamed("failed", "failed_before"),
            after_df.withColumnRenamed("failed", "failed_after"),
        ]
    )
    totals = [
        or_zero(F.sum(name)).alias(name) for name in ("failed_before", "failed_after")
    ]
    cleared_count = count_if(expr("record_id IS NOT NULL AND failed_after = 0")).alias(
        "cleared_records"
    )
    per_record_df = combined_df.groupBy("area", "checklist", "record_id").agg(*totals)
    return per_record_df.groupBy("area", "checklist").agg(*totals, cleared_count)


def compare_messages(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare finding counts between two snapshots by checklist, status and message."""
    snapshots = {"rows_before": before_df, "rows_after": after_df}
    combined_df = union_all(
        ensure_copies_column(findings).withColumnRenamed("copies", name)
        for name, findings in snapshots.items()
    )
    return combined_df.groupBy("checklist", "status", "message").agg(
        *(or_zero(F.sum(name)).alias(name) for name in snapshots)
    )
