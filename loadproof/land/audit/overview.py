"""Land audit summaries computed directly from the staging tables.

None of these jobs materializes the full log. To summarize an existing log, pass it to the functions in
`loadproof.operators.summaries`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadproof.land.layout import Source, open_staging
from loadproof.land.rules import LAND_RULES
from loadproof.operators import summaries
from loadproof.operators.findings import OPEN_STATUSES, filter_by_status
from loadproof.operators.sampling import draw_stratified_sample
from loadproof.plans.rules import RulePack

_LOGGED_RULES = LAND_RULES.logged()


def _reduce_findings_by_area(
    spark: SparkSession,
    source: Source,
    rule_pack: RulePack,
    reducer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``reducer`` to each area's findings and combine the results."""
    staging = open_staging(spark, source)
    return rule_pack.area_by_area(spark, lambda rules: reducer(rules.findings(staging)))


def _open(findings: DataFrame) -> DataFrame:
    return filter_by_status(findings, OPEN_STATUSES)


def status_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize passed, failed and manual-review findings per data area, and show whether go-live is blocked."""
    return summaries.build_scorecard(
        _reduce_findings_by_area(spark, source, _LOGGED_RULES, summaries.status_counts)
    )


def failure_message_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each checklist's messages by frequency, so that the most common cause can be fixed first."""
    return summaries.message_counts(
        _reduce_findings_by_area(spark, source, _LOGGED_RULES, _open)
    )


def record_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List each record with open findings once, with all the checks it did not pass, including side checks."""
    return summaries.worklist(
        _reduce_findings_by_area(spark, source, LAND_RULES, _open)
    )


def approx_failing_records(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct checked and failing records per area; the report's counts include duplicates."""
    return summaries.estimate_record_counts(
        _reduce_findings_by_area(
            spark, source, _LOGGED_RULES, summaries.record_sketches
        )
    )


def review_sample(
    spark: SparkSession, source: Source, *, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of log rows for manual review, stratified by checklist and status."""
    staging = open_staging(spark, source)
    findings = _LOGGED_RULES.area_by_area(
        spark, lambda rules: rules.merged_findings(staging)
    )
    return draw_stratified_sample(findings, size, seed)
