import pytest

from loadproof.errors import RuleError
from loadproof.plans.signoffs import SignedReport
from tests.support import assert_rows_equal, make_df

METRICS_SCHEMA = "area string, checklist string, message_digest string, failed_count bigint, example_ids string"
UNSIGNED = (None, None, None)


def test_merge_preserves_signoffs_only_for_unchanged_metrics(spark, output):
    unchanged_row = ("A", "same", None, 0, None)
    unsigned_row = ("A", "unsigned", "x", 1, "1")
    new_row = ("B", "same", None, 0, None)
    report = SignedReport(spark, output)
    report.merge(
        make_df(
            spark,
            METRICS_SCHEMA,
            [
                unchanged_row,
                unsigned_row,
                ("A", "worse", "x", 1, "1"),
                ("A", "gone", "x", 1, "1"),
            ],
        )
    )
    # The reviewer initials are fictitious.
    report.sign("AB", ["same", "worse", "gone"], "fine")

    other_rows = [unsigned_row, new_row, ("A", "worse", "x", 1, "2")]
    rerun_df = make_df(spark, METRICS_SCHEMA, [unchanged_row, *other_rows])
    expected = [
        (*unchanged_row, "Y", "AB", "fine"),
        *(row + UNSIGNED for row in other_rows),
    ]
    assert_rows_equal(report.merge(rerun_df), expected)
    assert_rows_equal(SignedReport(spark, output).merge(rerun_df), expected)

    with pytest.raises(RuleError, match="no checklist gone"):
        report.sign("AB", ["gone"])


def test_notes_and_signoffs_do_not_overwrite_each_other(spark, output):
    row_a = ("A", "item", "x", 1, "1")
    row_b = ("B", "item", "x", 1, "1")
    report = SignedReport(spark, output)
    report.merge(make_df(spark, METRICS_SCHEMA, [row_a, row_b]))
    assert_rows_equal(
        report.note("asked"),
        [(*row_a, None, None, "asked"), (*row_b, None, None, "asked")],
    )

    # The reviewer initials are fictitious.
    report.sign("AB", ["item"], "accepted", areas=["A"])
    assert_rows_equal(
        report.sign("CD"),
        [(*row_a, "Y", "CD", "accepted"), (*row_b, "Y", "CD", "asked")],
    )
    assert_rows_equal(
        report.note("again", areas=["B"]),
        [(*row_a, "Y", "CD", "accepted"), (*row_b, "Y", "CD", "again")],
    )
