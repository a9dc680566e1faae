import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from loadproof.land.audit import overview
from loadproof.operators import summaries
from loadproof.operators.findings import COUNTED_FINDINGS_SCHEMA
from loadproof.operators.ranking import with_row_numbers
from loadproof.operators.sampling import draw_stratified_sample
from loadproof.sql_forms import load_sql
from tests.support import assert_rows_equal, make_df, collect_rows, run_sql, settings


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaab"), value) for value in rng.sample(range(10_000), 500)
    ] + [("c", None)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_numbers(
            make_df(spark, "name string, value int", rows), "name", [desc("value")], "n"
        )
    expected = [
        (name, value, n)
        for name in "abc"
        for n, value in enumerate(
            sorted((v for group, v in rows if group == name), reverse=True), start=1
        )
    ]
    assert_rows_equal(numbered_df, expected)


def test_compare_runs_counts_record_as_cleared_only_when_no_failures_remain(spark):
    def count_failures(rows):
        return summaries.count_failures_per_record(
            make_df(
                spark, COUNTED_FINDINGS_SCHEMA, [("A", *row, "text", 1) for row in rows]
            )
        )

    before_df = count_failures(
        [
            ("c", 1, "FAIL"),
            ("c", 1, "FAIL"),
            ("c", 2, "FAIL"),
            ("c", None, "FAIL"),
            ("gone", 1, "PASS"),
        ]
    )
    after_df = count_failures([("c", 1, "FAIL"), ("c", 2, "PASS"), ("new", 1, "FAIL")])
    expected = [("A", "c", 4, 1, 1), ("A", "gone", 0, 0, 0), ("A", "new", 0, 1, 0)]
    assert_rows_equal(summaries.compare_runs(before_df, after_df), expected)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_sampling_is_weighted_by_row_count(spark, scale):
    row_counts = {record_id: n * scale for record_id, n in enumerate([1, 1, 2, 6, 10])}
    num_strata, sample_size = 1500, 5
    rows = [
        ("A", str(s), record_id, "PASS", None, n)
        for s in range(num_strata)
        for record_id, n in row_counts.items()
    ]
    sample = draw_stratified_sample(
        make_df(spark, COUNTED_FINDINGS_SCHEMA, rows), sample_size, seed=1
    ).collect()

    assert len(sample) == num_strata * sample_size
    counts_per_stratum = Counter((row.checklist, row.record_id) for row in sample)
    assert all(
        count <= row_counts[record_id]
        for (_, record_id), count in counts_per_stratum.items()
    )
    for record_id, count in Counter(row.record_id for row in sample).items():
        expected = (
            num_strata * sample_size * row_counts[record_id] / sum(row_counts.values())
        )
        assert abs(count - expected) < 4 * expected**0.5


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [
        ("A", "c", record_id, "PASS", "PASS", 1 + record_id % 3)
        for record_id in range(200)
    ]

    def collect_sample(findings_df, seed):
        return sorted(collect_rows(draw_stratified_sample(findings_df, 25, seed)))

    baseline = collect_sample(make_df(spark, COUNTED_FINDINGS_SCHEMA, rows), 1)
    assert baseline == collect_sample(
        make_df(spark, COUNTED_FINDINGS_SCHEMA, rows[::-1]).repartition(3), 1
    )
    assert baseline != collect_sample(make_df(spark, COUNTED_FINDINGS_SCHEMA, rows), 2)


def test_review_sample_draws_logged_findings_from_every_stratum(spark, hostile_folder):
    finding_counts = Counter(run_sql(hostile_folder, load_sql("logged_findings"))[1])
    stratum_sizes = Counter(
        (checklist, status) for _, checklist, _, status, _ in finding_counts.elements()
    )
    sample = overview.review_sample(spark, hostile_folder).collect()

    assert (
        Counter((r.area, r.checklist, r.record_id, r.status, r.message) for r in sample)
        <= finding_counts
    )
    assert_rows_equal(
        [
            (row.checklist, row.status, row.sample_no, row.stratum_size)
            for row in sample
        ],
        [
            (*stratum, n + 1, size)
            for stratum, size in stratum_sizes.items()
            for n in range(min(size, 25))
        ],
    )


def test_record_estimates_are_within_tolerance_of_exact_counts(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    exact = {
        area: counts
        for area, *counts in run_sql(folder, load_sql("exact_failing_records"))[1]
    }
    estimated = {
        area: counts
        for area, *counts in collect_rows(
            overview.approx_failing_records(spark, folder)
        )
    }
    assert estimated.keys() == exact.keys()
    for area, (failed_rows, *record_counts) in estimated.items():
        assert failed_rows == exact[area][0]
        assert all(
            abs(estimate - exact_count) <= 0.02 * exact_count
            for estimate, exact_count in zip(record_counts, exact[area][1:])
        )


def test_record_estimates_are_zero_without_record_ids(spark):
    findings_df = make_df(
        spark, COUNTED_FINDINGS_SCHEMA, [("A", "loaded", None, "FAIL", "empty", 1)]
    )
    assert_rows_equal(
        summaries.estimate_record_counts(summaries.record_sketches(findings_df)),
        [("ALL", 0, 0, 0)],
    )
