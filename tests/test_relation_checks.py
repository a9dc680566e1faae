from decimal import Decimal

import pytest

from loadproof.errors import RuleError
from loadproof.operators.duplicates import NoDuplicates
from loadproof.operators.links import Reciprocal
from loadproof.operators.relation_checks import (
    ChildSumEquals,
    HasChild,
    HasChildRoles,
    References,
    Role,
    SentinelLookup,
    ValidCombination,
)
from loadproof.operators.table_checks import ManualItem, NotEmpty, placeholder_table
from tests.support import assert_rows_equal, make_input_table, collect_verdicts

PASSED = ("PASS", "PASS")
RECIPROCAL_CHECK = Reciprocal(
    ["a", "a_part"],
    ["b", "b_part"],
    "from {a} {a_part}",
    "to {b} {b_part}",
    sentinels={"a_part": 0, "b_part": 0},
)
LINK_SCHEMA = "a string, a_part int, b string, b_part int"


def statuses(check, table, **inputs):
    return [status for status, _ in collect_verdicts(check, table, **inputs)]


def test_not_empty_returns_one_table_level_finding(spark):
    empty = make_input_table(spark, "x int", [])
    non_empty = make_input_table(spark, "x int", [[None], [1]])
    assert_rows_equal(
        NotEmpty().judge(empty, {}), [(None, "FAIL", "records is empty", 1)]
    )
    assert_rows_equal(
        NotEmpty("ask", "CHECK").judge(empty, {}), [(None, "CHECK", "ask", 1)]
    )
    assert_rows_equal(
        NotEmpty(silent_pass=True).judge(non_empty, {}), [(None, "PASS", None, 1)]
    )
    with pytest.raises(RuleError, match="FAIL or CHECK"):
        NotEmpty(on_empty="PASS")


def test_manual_item_is_always_flagged_for_review(spark):
    assert_rows_equal(
        ManualItem("Look").judge(placeholder_table(spark), {}),
        [(None, "CHECK", "Look", 1)],
    )


def test_references_normalizes_text_and_fails_null_keys(spark):
    lines = make_input_table(spark, "name string", [["co1 "], [" CO1"], [None], ["é"]])
    companies = make_input_table(
        spark, "code string", [["CO1"], ["CO1"], [None], ["E"]]
    )
    assert_rows_equal(
        References("companies", {"name": "code"}, "unknown", fan_out=True).judge(
            lines, {"companies": companies}
        ),
        [
            (0, "PASS", "PASS", 2),
            (1, "FAIL", "unknown", 1),
            (2, "FAIL", "unknown", 1),
            (3, "FAIL", "unknown", 1),
        ],
    )


def test_join_keys_match_across_numeric_type_widths(spark):
    children = make_input_table(
        spark, "key int, rate decimal(5,1)", [(1, Decimal("0.5")), (2, Decimal("0.5"))]
    )
    parents = make_input_table(
        spark, "key bigint, rate decimal(9,4)", [(1, Decimal("0.5"))]
    )
    assert statuses(
        References("parents", ["key", "rate"]), children, parents=parents
    ) == ["PASS", "FAIL"]


def test_valid_combination_requires_full_composite_key_match(spark):
    table = make_input_table(
        spark, "a string, b string", [("x", "1"), ("x", "2"), ("z", None)]
    )
    allowed = make_input_table(
        spark, "a string, b string", [("x", "1"), ("y", "2"), ("z", None)]
    )
    check = ValidCombination("listed", ["a", "b"], "bad", silent_pass=True)
    assert collect_verdicts(check, table, listed=allowed) == [
        ("PASS", None),
        ("FAIL", "bad"),
        ("FAIL", "bad"),
    ]


def test_sentinel_matches_null_on_both_join_sides(spark):
    tracts = make_input_table(
        spark, "twp int, sec string", [(None, None), (0, "null "), (0, ""), (1, None)]
    )
    grid = make_input_table(spark, "twp int, sec string", [(0, None)])
    check = SentinelLookup("grid", ["twp", "sec"], sentinels={"twp": 0, "sec": "NULL"})
    assert statuses(check, tracts, grid=grid) == ["PASS", "PASS", "FAIL", "FAIL"]


@pytest.mark.parametrize(("fan_out", "copies"), [(False, 1), (True, 2)])
def test_has_child_repeats_pass_only_with_fan_out(spark, fan_out, copies):
    parents = make_input_table(spark, "x int", [[0], [0]])
    children = make_input_table(spark, "parent bigint", [[0], [0], [None], [9]])
    check = HasChild("children", {"id": "parent"}, "childless", fan_out=fan_out)
    assert_rows_equal(
        check.judge(parents, {"children": children}),
        [(0, *PASSED, copies), (1, "FAIL", "childless", 1)],
    )


def test_child_roles_fan_out_both_passes_and_failures(spark):
    lessor = ("LESSOR", 0)
    company = ("WI", 1)
    both = ("LESSOR", 1)
    children_by_parent = [
        [],
        [lessor] * 3,
        [company] * 2,
        [lessor] * 3 + [company] * 2,
        [both],
    ]
    rows = [
        (parent_id, *child)
        for parent_id, children in enumerate(children_by_parent)
        for child in children
    ]
    roles = [Role({"kind": "LESSOR"}, "no lessor"), Role({"own": 1}, "no company")]
    findings_df = HasChildRoles("lines", {"id": "parent"}, roles, fan_out=True).judge(
        make_input_table(spark, "x int", [[0]] * 5),
        {"lines": make_input_table(spark, "parent bigint, kind string, own int", rows)},
    )
    expected_failures = [
        (0, "FAIL", "no lessor", 1),
        (1, "FAIL", "no company", 3),
        (2, "FAIL", "no lessor", 2),
    ]
    assert_rows_equal(
        findings_df, [*expected_failures, (3, *PASSED, 6), (4, *PASSED, 1)]
    )


def test_child_sums_are_exact_and_skip_parents_without_children(spark):
    parents = make_input_table(
        spark, "total decimal(18,2)", [[Decimal("0.30")], [5], [None], [5], [5]]
    )
    child_rows = [(0, Decimal("0.10")), (0, Decimal("0.20")), (1, 4), (2, 4), (3, None)]
    children = make_input_table(spark, "parent bigint, part decimal(18,2)", child_rows)
    check = ChildSumEquals("children", {"id": "parent"}, "total", "part")
    assert statuses(check, parents, children=children) == [
        "PASS",
        "FAIL",
        "PASS",
        "PASS",
    ]


def test_duplicates_are_reported_per_group_under_lowest_id(spark):
    table = make_input_table(
        spark,
        "lot string, share int",
        [(None, None), ("  ", None), ("", 0), ("a", 1), ("A ", 1)],
    )
    check = NoDuplicates(["lot", "share"], "repeated", sentinels={"lot": ""})
    assert_rows_equal(
        check.judge(table, {}),
        [(0, "FAIL", "repeated", 1), (2, *PASSED, 1), (3, "FAIL", "repeated", 1)],
    )
    assert_rows_equal(check.surplus(table), [(1, 0), (4, 3)])


def test_one_way_link_fails_once_per_endpoint(spark):
    reciprocal_rows = [
        ("A", None, "B", 1),
        ("b ", 1, "A", 0),
        ("A", None, "B", 1),
        ("D", 0, "D", None),
    ]
    findings_df = RECIPROCAL_CHECK.judge(
        make_input_table(spark, LINK_SCHEMA, [("a", None, "C", 2), *reciprocal_rows]),
        {},
    )
    assert_rows_equal(
        findings_df, [(0, "FAIL", "from a NULL", 1), (0, "FAIL", "to C 2", 1)]
    )


def test_links_with_null_keys_stay_unmatched_and_get_no_reverse_link(spark):
    rows = [
        (None, 1, "B", 1),
        ("B", 1, None, 1),
        (None, 1, None, 1),
        ("x ", None, "Y", 3),
        ("X", 0, "Y", 3),
    ]
    links = make_input_table(spark, LINK_SCHEMA, rows)
    assert_rows_equal(RECIPROCAL_CHECK.one_way_links(links), links.rows)
    reverse_links_df = RECIPROCAL_CHECK.missing_reverses(links).select(
        "source_id", "a", "a_part", "b", "b_part"
    )
    assert_rows_equal(reverse_links_df, [(3, "Y", 3, "x ", None)])
