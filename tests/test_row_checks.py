from decimal import Decimal

from loadproof.operators.row_checks import (
    Ban,
    FixedDigits,
    ForbiddenPairs,
    HasElement,
    OrderedPairs,
    PopulatedIff,
    Required,
    RequiredAll,
    RequiredTiered,
    RequiredUnless,
    SumAtMost,
)
from tests.support import assert_rows_equal, make_input_table, collect_verdicts

PASSED = ("PASS", "PASS")


def test_required_treats_only_null_as_missing(spark):
    table = make_input_table(spark, "name string", [["x"], [""], [" "], [None]])
    assert collect_verdicts(Required("name"), table) == [
        PASSED,
        PASSED,
        PASSED,
        ("FAIL", "name is missing"),
    ]


def test_required_all_reports_every_null_column_in_order(spark):
    table = make_input_table(spark, "a int, b int", [(1, 1), (None, None), (1, None)])
    assert collect_verdicts(RequiredAll({"b": "no B; ", "a": "no A; "}), table) == [
        PASSED,
        ("FAIL", "no B; no A; "),
        ("FAIL", "no B; "),
    ]


def test_required_tiered_flags_for_review_when_only_lower_tier_is_null(spark):
    table = make_input_table(
        spark, "hard int, soft int", [(1, 1), (1, None), (None, None), (None, 1)]
    )
    assert collect_verdicts(RequiredTiered(["hard"], ["soft"], "Look: "), table) == [
        PASSED,
        ("CHECK", "Look: soft is missing; "),
        ("FAIL", "hard is missing; soft is missing; "),
        ("FAIL", "hard is missing; "),
    ]


def test_populated_iff_fails_in_both_directions_and_on_null_condition(spark):
    rows = [("CON", "x"), ("con ", None), ("LSE", "x"), ("LSE", None), (None, "x")]
    check = PopulatedIff("name", {"kind": "CON"}, "missing", "unexpected", "undecided")
    assert collect_verdicts(
        check, make_input_table(spark, "kind string, name string", rows)
    ) == [
        PASSED,
        ("FAIL", "missing"),
        ("FAIL", "unexpected"),
        PASSED,
        ("FAIL", "undecided"),
    ]


def test_required_unless_passes_exempt_rows_and_null_conditions(spark):
    rows = [
        (None, "royalty rate  "),
        (None, "SMITH"),
        (None, None),
        (None, " ROYALTY RATE"),
        ("7", "SMITH"),
    ]
    table = make_input_table(spark, "number string, name string", rows)
    results = collect_verdicts(
        RequiredUnless("number", {"name": ["ROYALTY RATE"]}), table
    )
    assert [status for status, _ in results] == ["PASS", "FAIL", "PASS", "FAIL", "PASS"]


def test_text_normalization_can_be_disabled(spark):
    table = make_input_table(
        spark,
        "number string, name string",
        [(None, "rate "), (None, "RATE")],
        fold_text=False,
    )
    results = collect_verdicts(RequiredUnless("number", {"name": "RATE"}), table)
    assert [status for status, _ in results] == ["FAIL", "PASS"]


def test_ordered_pairs_reports_first_violation_and_treats_null_as_zero(spark):
    rows = [(10, 10, 10), (None, 1, 0), (10, 11, 13), (None, None, None), (5, -1, None)]
    check = OrderedPairs([("net", "gross"), ("own", "net")], labels={"net": "Net"})
    assert collect_verdicts(
        check, make_input_table(spark, "gross int, net int, own int", rows)
    ) == [
        PASSED,
        ("FAIL", "Net is greater than gross"),
        ("FAIL", "Net is greater than gross"),
        PASSED,
        ("FAIL", "own is greater than Net"),
    ]


def test_sum_at_most_is_exact(spark):
    rows = [
        (Decimal("0.1"), Decimal("0.2")),
        (Decimal("0.3"), Decimal("0.00000001")),
        (None, None),
    ]
    table = make_input_table(spark, "a decimal(18,8), b decimal(18,8)", rows)
    assert collect_verdicts(SumAtMost(["a", "b"], 0.3), table) == [
        PASSED,
        ("FAIL", "a + b exceeds 0.3"),
        PASSED,
    ]


def test_fixed_digits_accepts_only_ascii_digits_and_trailing_spaces(spark):
    # Synthetic examples of malformed numbers.
    invalid = [
        "12",
        "12345",
        "12A4",
        "",
        " 123",
        "1234\n",
        "1234\t",
        "１２３４",
        "١٢٣٤",
    ]
    valid = ["0012", "1234 ", None]
    results = collect_verdicts(
        FixedDigits("number", 4),
        make_input_table(spark, "number string", [[n] for n in invalid + valid]),
    )
    assert [status for status, _ in results] == ["FAIL"] * len(invalid) + [
        "PASS"
    ] * len(valid)


def test_forbidden_pairs_reports_raw_values_and_passes_nulls(spark):
    rows = [
        ("partmin ", "min", "0001"),
        ("MIN", "MIN", None),
        ("MIN", "COMIN", "2"),
        (None, "MIN", "3"),
    ]
    check = ForbiddenPairs(
        [
            Ban(
                {"category": ["MIN", "PARTMIN"], "kind": "MIN"},
                "{id}-{tract}: not {kind}",
            )
        ]
    )
    assert collect_verdicts(
        check,
        make_input_table(spark, "category string, kind string, tract string", rows),
    ) == [
        ("FAIL", "0-0001: not min"),
        ("FAIL", "1-: not MIN"),
        PASSED,
        PASSED,
    ]


def test_has_element_counts_only_non_null_elements(spark):
    table = make_input_table(
        spark, "teams array<bigint>", [[None], [[]], [[None]], [[4, None, 4]]]
    )
    assert_rows_equal(
        HasElement("teams", "none", fan_out=True).judge(table, {}),
        [
            (0, "FAIL", "none", 1),
            (1, "FAIL", "none", 1),
            (2, "FAIL", "none", 1),
            (3, "PASS", "PASS", 2),
        ],
    )


def test_has_element_can_require_non_null_struct_field(spark):
    table = make_input_table(
        spark,
        "entries array<struct<key bigint>>",
        [[[{"key": None}]], [[None, {"key": 1}]]],
    )
    assert collect_verdicts(HasElement("entries", field="key"), table) == [
        ("FAIL", "entries is empty"),
        PASSED,
    ]


def test_column_names_need_no_quoting_and_do_not_collide_with_findings_columns(spark):
    table = make_input_table(
        spark, "`unit.name` string, status string", [(None, "open"), (None, "shut")]
    )
    results = collect_verdicts(RequiredUnless("unit.name", {"status": "shut"}), table)
    assert results == [("FAIL", "unit.name is missing"), PASSED]
