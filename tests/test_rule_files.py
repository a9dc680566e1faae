import pytest

from loadproof.errors import RuleError
from loadproof.land.rules import LAND_RULES
from loadproof.plans.audit import audit_with_rule_file
from loadproof.plans.rule_file import OPERATORS, read_rule_file
from loadproof.plans.waivers import Waiver, read_waivers, count_waivers, apply_waivers
from loadproof.sources.staging import Staging
from tests.support import assert_rows_equal, write_tables

TABLES_TOML = """
[tables.item]
columns = "id bigint, kind string, parts array<struct<part_id bigint, code string>>"
id_column = "id"

[tables.part]
table = "item"
elements = "parts"
id_column = "part_id"
"""


def write_config(tmp_path, text):
    path = tmp_path / "client.toml"
    path.write_text(text)
    return path


def write_rule_file(tmp_path, *rules):
    return write_config(
        tmp_path,
        TABLES_TOML
        + "".join("\n[[rules]]\n" + rule.replace("; ", "\n") for rule in rules),
    )


@pytest.mark.parametrize(
    ("rule", "complaint"),
    [
        ('input = "item"; operator = "nonsense"', "unknown operator 'nonsense'"),
        ('input = "thing"; operator = "required"; column = "id"', "no input 'thing'"),
        ('input = "item"; operator = "required"; column = "size"', "no column 'size'"),
        (
            'input = "item"; operator = "references"; other = "thing"; on = "id"',
            "no input 'thing'",
        ),
        (
            'input = "item"; operator = "references"; other = "part"; on = "id"',
            "'part' has no column 'id'",
        ),
        (
            'input = "item"; operator = "required"; column = "id"; colour = 1',
            "unknown option: colour",
        ),
        (
            'input = "item"; operator = "fixed_digits"; column = "id"',
            "missing option: digits",
        ),
        (
            'input = "item"; operator = "required_all"; columns = []',
            "option 'columns' is empty",
        ),
        (
            'input = "item"; operator = "ordered_pairs"; pairs = [["id"]]',
            "not enough values",
        ),
        (
            'input = "item"; operator = "has_element"; column = "kind"',
            "DATATYPE_MISMATCH",
        ),
        ('input = "item"; operator = "not_empty"; area = "../x"', "names a folder"),
        ('operator = "not_empty"', "without an input"),
    ],
)
def test_invalid_rule_is_rejected_before_any_check_runs(
    spark, tmp_path, rule, complaint
):
    valid_rule = 'checklist = "good"; input = "item"; operator = "not_empty"'
    rules_path = write_rule_file(tmp_path, valid_rule, f'checklist = "bad"; {rule}')
    with pytest.raises(RuleError, match=f"rule 'bad': .*{complaint}"):
        audit_with_rule_file(
            spark, rules_path, str(tmp_path / "never-read"), str(tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


def test_rule_file_operators_match_land_rule_operators():
    assert set(OPERATORS.values()) == {type(rule.check) for rule in LAND_RULES.rules}


def test_rules_support_row_filter_nested_input_or_no_input(spark, tmp_path):
    layout, pack = read_rule_file(
        write_rule_file(
            tmp_path,
            'checklist = "kit"; input = "item"; operator = "has_element"; column = "parts"; only = { kind = "KIT" }',
            'checklist = "kind"; input = "item"; operator = "required"; column = "kind"',
            'checklist = "code"; input = "part"; operator = "required"; column = "code"; distinct = true',
            'checklist = "look"; operator = "manual_item"; message = "Look"',
        )
    )
    rows = [(1, "kit ", []), (2, None, [{"part_id": 5}, {"part_id": 5}])]
    findings_df = pack.log_rows(
        Staging(spark, layout, write_tables(tmp_path, layout.schemas, {"item": rows}))
    )
    assert_rows_equal(
        findings_df.drop("message"),
        [
            ("item", "kit", 1, "FAIL"),
            ("item", "kind", 1, "PASS"),
            ("item", "kind", 2, "FAIL"),
            ("part", "code", 5, "FAIL"),
            ("general", "look", None, "CHECK"),
        ],
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('[[waivers]]\nchecklist = "payee_ownr"', "unknown checklist: payee_ownr"),
        (
            '[[waivers]]\nchecklist = "interest_duplicates"\nwhen_null = "wi"',
            "does not judge single records",
        ),
        ('[[waiver]]\nchecklist = "payee_owner"', "unknown section: waiver"),
        ("[[waivers", "cannot read"),
    ],
)
def test_invalid_waiver_is_rejected(tmp_path, text, complaint):
    with pytest.raises(RuleError, match=complaint):
        apply_waivers(LAND_RULES, read_waivers(write_config(tmp_path, text)))


def test_null_waiver_does_not_cover_blank_or_unknown_values(land):
    payees = [
        {"payee_id": i, "owner_number": number}
        for i, number in enumerate([None, "", "X", "A"])
    ]
    staging = land(payee=payees, land_owner=[{"owner_id": 1, "owner_number": "A"}])
    pack = LAND_RULES.in_areas("AgreementPayee")
    counts_df = count_waivers(
        apply_waivers(pack, [Waiver("payee_owner", "owner_number")]).log_rows(staging)
    )
    assert_rows_equal(
        counts_df.drop("area"), [("payee_owner", 1, 1, 2), ("payee_method", 0, 0, 4)]
    )
    with pytest.raises(RuleError, match="no column 'number'"):
        apply_waivers(pack, [Waiver("payee_owner", "number")]).findings(staging)
