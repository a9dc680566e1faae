"""Build the review report, with one row per checklist item for sign-off.

Each function takes a stored log or findings with a ``copies`` count. The log can be heavily skewed
toward one checklist, so a checklist's rows are never collected in one partition: counts use map-side
aggregation, and the two top-five lists are limited to five rows per input partition before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_first,
    col,
    collect_list,
    flatten,
    ifnull,
    least,
    length,
    lit,
    nullif,
    row_number,
    rtrim,
    sort_array,
    struct,
)

from loadproof.operators.findings import (
    FAIL,
    PASS,
    count_status,
    filter_failures,
    ensure_copies_column,
)

MAX_EXAMPLES = 5
REPORT_KEY = ("area", "checklist")
REPORT_METRICS = ("message_digest", "failed_count", "example_ids")


def _collect_top_n(
    df: DataFrame, order_by: list[Column], value: Column, limit: int
) -> DataFrame:
    """Collect ``value`` from the top ``limit`` rows of each checklist into the ordered array ``leading``."""
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy("checklist").orderBy(*order_by))
    )
    sorted_values = sort_array(
        collect_list(struct("rank", value.alias("value")))
    ).getField("value")
    return (
        ranked_df.where(col("rank") <= limit)
        .groupBy("checklist")
        .agg(sorted_values.alias("leading"))
    )


def list_checklists(log: DataFrame) -> DataFrame:
    """Return one row per area and checklist in the log, with its FAIL row count in that area."""
    return (
        ensure_copies_column(log)
        .groupBy(*REPORT_KEY)
        .agg(count_status(FAIL).alias("failed_in_area"))
    )


def count_failures(log: DataFrame) -> DataFrame:
    """Return each area and checklist with the checklist's FAIL count across all areas, including duplicates."""
    checklist_total = F.sum("failed_in_area").over(Window.partitionBy("checklist"))
    return list_checklists(log).select(
        *REPORT_KEY, checklist_total.alias("failed_count")
    )


def example_ids(log: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """Return the lowest failing record ids for each checklist with failures, joined by '; '.

    Duplicates are kept. Null ids sort first and count toward ``limit``, but are omitted from the output.
    """
    repeated_ids = array_repeat("record_id", least("copies", lit(limit)).cast("int"))
    lowest_ids_df = _collect_top_n(
        filter_failures(ensure_copies_column(log)),
        [asc_nulls_first("record_id")],
        repeated_ids,
        limit,
    )
    joined_ids = array_join(
        F.slice(flatten("leading"), 1, limit).cast("array<string>"), "; "
    )
    return lowest_ids_df.select(
        "checklist", nullif(joined_ids, lit("")).alias("example_ids")
    )


def message_digest(log: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """Return the longest distinct non-'PASS' messages, one per line, for each checklist that has any.

    Status is ignored, and null messages are treated as empty strings.
    """
    message = col("message")
    messages_df = log.select(
        "checklist", ifnull(message, lit("")).alias("message")
    ).where(message != PASS)
    longest_df = _collect_top_n(
        messages_df.distinct(), [length(rtrim(message)).desc(), message], message, limit
    )
    return longest_df.select(
        "checklist", array_join("leading", "\n").alias("message_digest")
    )


def build_review_report(log: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """Return the message digest, failure count and example ids for each area and checklist, unsorted.

    A checklist that spans areas shows the same combined metrics in each. The digest is 'PASS' if that is
    the only message, and null if it would be empty. The log is scanned three times with different
    projections and filters, so it should be materialized first.
    """
    digest = nullif(ifnull("message_digest", lit(PASS)), lit(""))
    return (
        count_failures(log)
        .join(message_digest(log, limit), "checklist", "left")
        .join(example_ids(log, limit), "checklist", "left")
        .withColumn("message_digest", digest)
        .select(*REPORT_KEY, *REPORT_METRICS)
    )
