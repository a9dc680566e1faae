from loadproof.operators.findings import COUNTED_FINDINGS_SCHEMA, explode_copies
from loadproof.operators.report import build_review_report
from tests.support import assert_rows_equal, make_df


def collect_report(spark, rows):
    return {
        (row.area, row.checklist): row
        for row in build_review_report(
            make_df(spark, COUNTED_FINDINGS_SCHEMA, rows)
        ).collect()
    }


def test_example_ids_keep_duplicates_and_count_nulls_toward_limit(spark):
    failures_by_checklist = {
        "ids": [(None, 1), (11, 1), (2, 2), (10, 1), (9, 1)],
        "nulls": [(None, 5), (1, 1)],
        "one": [(3, 10**12)],
    }
    rows = [
        ("A", checklist, record_id, "FAIL", "bad", copies)
        for checklist, failures in failures_by_checklist.items()
        for record_id, copies in failures
    ]
    report = collect_report(spark, [*rows, ("A", "ids", 1, "CHECK", "look", 1)])
    assert {
        checklist: (row.failed_count, row.example_ids)
        for (_, checklist), row in report.items()
    } == {
        "ids": (6, "2; 2; 9; 10"),
        "nulls": (6, None),
        "one": (10**12, "3; 3; 3; 3; 3"),
    }


def test_digest_contains_five_longest_messages_regardless_of_status(spark):
    cases = [
        (["PASS"], "PASS"),
        ([None], None),
        (["PASS", None], None),
        (["PASS", "bb", "a", "bb"], "bb\na"),
        (["a", None], "a\n"),
        (["pass", "PASS "], "PASS \npass"),
        (["a     ", "bb"], "bb\na     "),
        (list("fedcba"), "a\nb\nc\nd\ne"),
    ]
    rows = [
        ("A", str(i), 1, "PASS", message, 1)
        for i, (messages, _) in enumerate(cases)
        for message in messages
    ]
    report = collect_report(spark, rows)
    assert [report["A", str(i)].message_digest for i in range(len(cases))] == [
        digest for _, digest in cases
    ]
    assert {(row.failed_count, row.example_ids) for row in report.values()} == {
        (0, None)
    }


def test_checklist_in_two_areas_reports_combined_metrics_in_both(spark):
    findings_df = make_df(
        spark,
        COUNTED_FINDINGS_SCHEMA,
        [
            ("Unit", "tracts", 4, "FAIL", "x", 1),
            ("Tract", "tracts", 2, "FAIL", "yy", 2),
        ],
    )
    expected = [(area, "tracts", "yy\nx", 3, "2; 2; 4") for area in ("Unit", "Tract")]
    assert_rows_equal(build_review_report(findings_df), expected)
    assert_rows_equal(build_review_report(explode_copies(findings_df)), expected)
