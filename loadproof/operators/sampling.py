"""Deterministic stratified sampling of findings weighted by their ``copies`` count.

Conceptually, each copy of a finding gets an exponential arrival time derived from a hash of its values,
and the earliest arrivals in each stratum are sampled. A finding's arrival times are generated in order:
with n copies remaining, the next interarrival time is an exponential variate divided by n. This means
only the first few need to be computed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expm1,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from loadproof.operators.findings import FINDING_COLUMNS
from loadproof.operators.joins import lookup_join
from loadproof.sources.storage import materialize

STRATUM = ["checklist", "status"]


def draw_stratified_sample(findings: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` findings per checklist and status, uniformly and without replacement.

    Duplicate findings must already be aggregated into one row with a ``copies`` count. The input is
    scanned twice. The sample depends only on the findings' values and the seed.
    """
    stratum_sizes_df = materialize(
        findings.groupBy(STRATUM).agg(F.sum("copies").alias("stratum_size")), "strata"
    )
    hashed_df = lookup_join(findings, stratum_sizes_df, STRATUM, "inner").withColumn(
        "_hash", xxhash64(lit(seed), *FINDING_COLUMNS)
    )

    # Prefilter on first arrival time to reduce the rows sorted. The cutoff is set so that this many
    # copies are expected to arrive before it; the probability of fewer than ``size`` is below 1e-40.
    expected_arrivals = 4 * size + 100
    candidates_df = hashed_df.where(
        -expm1(-_interarrival_time(lit(1))) * col("stratum_size") <= expected_arrivals
    )

    arrival_time = aggregate(
        sequence(lit(1), "_turn"),
        lit(0.0),
        lambda acc, copy_number: acc + _interarrival_time(copy_number),
    )
    arrival_window = Window.partitionBy(STRATUM).orderBy(
        arrival_time, "area", "record_id", "message"
    )
    return (
        candidates_df.withColumn(
            "_turn", explode(sequence(lit(1), least("copies", lit(size))))
        )
        .withColumn("sample_no", row_number().over(arrival_window))
        .where(col("sample_no") <= size)
        .select(*STRATUM, "sample_no", "stratum_size", "area", "record_id", "message")
    )


def _interarrival_time(copy_number: Column) -> Column:
    """Return the time between the arrival of a finding's previous copy and copy ``copy_number``."""
    uniform = (
        shiftrightunsigned(xxhash64("_hash", copy_number.cast("long")), 11) + 1
    ) / 2.0**53
    return -log(uniform) / (col("copies") - copy_number + 1)
