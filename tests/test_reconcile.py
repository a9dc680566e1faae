import random
import re

import pytest

from loadproof.operators.reconcile import HOT_KEY_MIN_ROWS, Comparison, Reconcile
from tests.support import (
    assert_rows_equal,
    make_input_table,
    count_plan_output_rows,
    starts_no_job,
)

INPUT_SCHEMA = "key string, a int, b int, c int"
COMPARISONS = [Comparison(name, name, f"{name}; ") for name in "abc"]


def reconcile(spark, table_rows, feed_rows, **options):
    check = Reconcile("feed", "key", COMPARISONS, "no feed; ", "no record; ", **options)
    return check.judge(
        make_input_table(spark, INPUT_SCHEMA, table_rows),
        {"feed": make_input_table(spark, INPUT_SCHEMA, feed_rows)},
    ).drop("copies")


def brute_force_reconcile(table_rows, feed_rows, null_as):
    null_row = (None, None, None, None)
    pairs = [
        (i, row, feed_row)
        for i, row in enumerate(table_rows)
        for feed_row in feed_rows
        if row[0] and row[0] == feed_row[0]
    ]
    matched_keys = {row[0] for _, row, _ in pairs}
    pairs += [
        (i, row, null_row)
        for i, row in enumerate(table_rows)
        if row[0] not in matched_keys
    ]
    pairs += [
        (None, null_row, feed_row)
        for feed_row in feed_rows
        if feed_row[0] not in matched_keys
    ]

    def build_finding(record_id, row, feed_row):
        value_pairs = [
            [null_as if value is None else value for value in pair]
            for pair in zip(row[1:], feed_row[1:])
        ]
        message = "no feed; " * (feed_row[0] is None) + "no record; " * (row[0] is None)
        message += "".join(
            f"{name}; "
            for name, (x, y) in zip("abc", value_pairs)
            if None not in (x, y) and x != y
        )
        has_null = any(None in pair for pair in value_pairs)
        return (
            (record_id, "FAIL", message)
            if message
            else (record_id, "PASS", None if has_null else "PASS")
        )

    return {build_finding(*pair) for pair in pairs}


def test_unmatched_row_also_reports_values_differing_from_null_default(spark):
    findings_df = reconcile(
        spark, [("w1", None, 1, 1), ("w2", 5, 0, None)], [("W1 ", 0, 1, 1)], null_as=0
    )
    assert_rows_equal(findings_df, [(0, "PASS", "PASS"), (1, "FAIL", "no feed; a; ")])


def test_feed_only_findings_are_deduplicated_and_null_comparison_passes_without_message(
    spark,
):
    feed_rows = [("k", 1, 1, 1), ("x", 1, 1, 1), ("y", 2, 2, 2), (None, 1, 1, 1)]
    assert_rows_equal(
        reconcile(spark, [("k", None, 1, 1)], feed_rows),
        [
            (0, "PASS", None),
            (None, "FAIL", "no record; "),
            (None, "FAIL", "no feed; no record; "),
        ],
    )


def test_empty_feed_fails_all_records_unless_skipped(spark):
    assert_rows_equal(
        reconcile(spark, [("k", 1, 1, 1)], []), [(0, "FAIL", "no feed; ")]
    )
    assert_rows_equal(reconcile(spark, [("k", 1, 1, 1)], [], skip_if_empty=True), [])


@pytest.mark.parametrize("null_as", [None, 0])
def test_hot_key_findings_match_brute_force(spark, null_as):
    rng = random.Random(3)

    def make_skewed_rows(num_rows):
        keys = (
            ["hot"] * 10
            + ["warm"] * 6
            + [None, *(f"k{rng.randrange(99)}" for _ in range(8))]
        )
        return [
            (rng.choice(keys), *(rng.choice([None, *range(12)]) for _ in "abc"))
            for _ in range(num_rows)
        ]

    table_rows = make_skewed_rows(150)
    feed_rows = make_skewed_rows(200) + [
        ("unknown", n, 0, 0) for n in range(2 * HOT_KEY_MIN_ROWS)
    ]
    assert sum(row[0] == "warm" for row in feed_rows) > HOT_KEY_MIN_ROWS
    assert_rows_equal(
        reconcile(spark, table_rows, feed_rows, null_as=null_as),
        brute_force_reconcile(table_rows, feed_rows, null_as),
    )


def test_plan_is_data_independent_and_built_lazily(spark):
    def get_normalized_plan(num_rows):
        rows = [("hot", n, 0, 0) for n in range(num_rows)]
        with starts_no_job(spark):
            findings_df = reconcile(spark, rows, rows, skip_if_empty=True)
        return re.sub(
            r"\d+", "", findings_df._jdf.queryExecution().analyzed().toString()
        )

    assert get_normalized_plan(1) == get_normalized_plan(4 * HOT_KEY_MIN_ROWS)


def test_hot_key_path_requires_skew_on_both_sides_and_joins_are_not_quadratic(spark):
    hot_key_rows = [("hot", n, n % 2, 0) for n in range(1000)]
    assert (
        count_plan_output_rows(
            "Generate", reconcile(spark, hot_key_rows[:1], hot_key_rows)
        )
        == 0
    )
    assert (
        0
        < count_plan_output_rows("Join", reconcile(spark, hot_key_rows, hot_key_rows))
        < 30 * len(hot_key_rows)
    )
