"""Test the triage jobs on small synthetic datasets against manually calculated results."""

from datetime import date
from decimal import Decimal

from loadproof.land.repair.defaults import fix_client_defaults
from loadproof.land.rules import TRACT_ACRES
from loadproof.land.triage import (
    blind_spots,
    causes,
    linked,
    owners,
    plausibility,
    rollups,
)
from tests.support import assert_rows_equal, collect_rows

# Default field values that pass each record's own validation checks.
TERM = {"term": 3, "term_unit": "Y", "expire_date_calc": date(2030, 1, 1)}
CODES = {"class_code": "LSE", "type_code": "OG", "rights_type_code": "ALL"}
VALID_TRACT = dict.fromkeys(TRACT_ACRES, 1) | {
    "area_id": 1,
    "tract_status_code": "A",
    "county": "X",
}
VALID_TRACT |= dict.fromkeys(
    ["formation_from_calc", "formation_to_calc", "formations_calc"], "*"
)
VALID_DOI_LINE = {
    "interest_type_code": "LESSOR",
    "company_int": 1,
    "owner_number": "N",
    "owner_name": "CO",
}
VALID_DOI_LINE |= {"billing_decimal": 1, "conveyed_decimal": 1}
SETUP_ROWS = [
    {"setup_id": 1, "list_name": "CODE_COMBINATION", "tract_status_code": "A", **CODES},
    {"setup_id": 2, "list_name": "LANDGRID", "county": "X"},
    {"setup_id": 3, "list_name": "COMPANY", "company_code": "CO"},
    {"setup_id": 4, "list_name": "HIERARCHY", "geo_basin_id": 9},
    {
        "setup_id": 5,
        "list_name": "TRACT_STATUS",
        "tract_status_code": "A",
        "tract_status_category_code": "PR",
    },
]


def make_agreement(agreement_id, **fields):
    return {"agreement_id": agreement_id} | TERM | CODES | fields


def make_tract(tract_id, agreement_id, **fields):
    return (
        {"agreement_tract_id": tract_id, "agreement_id": agreement_id}
        | VALID_TRACT
        | fields
    )


def make_doi_line(doi_id, tract_id, **fields):
    return {"doi_id": doi_id, "agreement_tract_id": tract_id} | VALID_DOI_LINE | fields


def test_readiness_counts_each_failing_record_once_per_agreement(spark, land):
    staging = land(
        setup_list=SETUP_ROWS,
        agreement=[
            make_agreement(1),
            make_agreement(2),
            make_agreement(3),
            make_agreement(4, term=None),
            make_agreement(5),
        ],
        agreement_tract=[
            make_tract(10, 1),
            make_tract(20, 2, area_id=None, gross_acres=None),
            make_tract(50, 5, tract_status_code="?"),
            make_tract(90, 9, area_id=None),
        ],
        tract_doi=[
            make_doi_line(1, 10),
            make_doi_line(2, 20, billing_decimal=None, owner_name="?"),
            make_doi_line(3, 50),
            make_doi_line(4, 20),
        ],
        provision=[{"provision_id": 7, "agreement_id": 2}],
        payee=[
            {"payee_id": n, "provision_id": provision_id}
            for n, provision_id in enumerate([7, 7, 8])
        ],
    )
    expected = [
        (1, False, 0, 0, 0, 0, True),
        (2, False, 1, 1, 1, 2, False),
        (3, False, 0, 0, 0, 0, True),
    ]
    expected += [(4, True, 0, 0, 0, 0, False), (5, True, 0, 0, 0, 0, False)]
    assert_rows_equal(rollups.agreement_readiness(spark, staging), expected)


def test_unit_worklist_groups_unknown_units_into_one_row(spark, land):
    staging = land(
        setup_list=SETUP_ROWS,
        land_area=[(1, 4), (2, 3)],
        agreement_tract=[
            make_tract(10, 1),
            make_tract(11, 1, company_net_acres_calc=7),
            make_tract(12, 1, area_id=8),
        ],
        tract_doi=[make_doi_line(1, 10)],
        asset=[{"asset_id": 1, "area_id": 1}, {"asset_id": 2}],
    )
    expected = [
        (1, 4, 9, 2, 1, 7, 1, 1),
        (2, 3, None, 0, 0, 0, 0, 0),
        (None, None, None, 1, 1, 1, 1, 1),
    ]
    assert_rows_equal(rollups.unit_worklist(spark, staging), expected)


def test_owner_exposure_does_not_fan_out_on_duplicate_owner_numbers(spark, land):
    staging = land(
        setup_list=SETUP_ROWS,
        land_owner=[(1, "N"), (2, "n "), (3, "UNUSED")],
        tract_doi=[
            make_doi_line(1, 10),
            make_doi_line(2, 10, owner_name="?", billing_decimal=None),
            make_doi_line(3, None, owner_number="n"),
        ],
        payee=[(1, 1, 5, "N"), (2, 1, None, "N"), (3, 1, 2, ""), (4, 1, 9, None)],
    )
    assert_rows_equal(
        rollups.owner_exposure(spark, staging),
        [("N", 3, 1, 1, 2, 5, True), ("", 0, 0, 0, 1, 2, False)],
    )


def test_orphan_records_checks_only_direct_parent(spark, land):
    staging = land(
        land_area=[(1,)],
        agreement_tract=[make_tract(10, 9)],
        tract_doi=[make_doi_line(1, 10), make_doi_line(2, None)],
    )
    expected = [("agreement_tract", "agreement_id", 10, 9, "absent")]
    expected += [("tract_doi", "agreement_tract_id", 2, None, "unset")]
    assert_rows_equal(blind_spots.orphan_records(spark, staging), expected)


def test_dangling_links_reports_first_error_per_endpoint(spark, land):
    links = [
        (1, "agr ", 1, 10, "AST", 5, 0),
        (2, "AGR", 2, 10, "XYZ", 5, None),
        (3, "AST", 1, 77, None, None, None),
    ]
    staging = land(
        agreement=[(1,), (2,)],
        agreement_tract=[(10, 1)],
        asset=[(5,)],
        cross_reference=links,
    )
    expected = [(2, "parent", "missing_tract"), (2, "child", "unknown_type")]
    expected += [(3, "parent", "missing_entity"), (3, "child", "unknown_type")]
    assert_rows_equal(blind_spots.dangling_links(spark, staging), expected)


def test_reports_violations_of_unenforced_checklist_rules(spark, land):
    staging = land(
        setup_list=SETUP_ROWS,
        asset=[(1,), (2,)],
        asset_tract=[(1, 1)],
        land_owner=[(1, "A", None, 0), (2, "B", None, 0), (3, "b", None, 1)],
        payee=[(1, 1, 1, "a"), (2, 1, 1, "B"), (3, 1, 1, "C")],
        provision=[
            {"provision_id": 1, "bill_tos": [None]},
            {"provision_id": 2, "bill_tos": [{"bill_to_id": 1}]},
        ],
        agreement_tract=[
            make_tract(10, 1),
            make_tract(11, 1),
            make_tract(12, 1, tract_status_code="?"),
        ],
        tract_doi=[
            make_doi_line(1, 10, interest_type_code="gwi"),
            make_doi_line(2, 11, interest_type_code="GWI", company_int=0),
        ],
    )
    expected = {
        "well_has_tract": 2,
        "payee_owner_active": 1,
        "bill_to_has_number": 2,
        "producing_tract_has_gwi": 11,
    }
    assert_rows_equal(
        blind_spots.unenforced_checklist_rules(spark, staging), expected.items()
    )


def test_flags_implausible_dates_acreages_and_amounts(spark, land):
    future_placeholder = date(2099, 1, 1)
    past_placeholder = date(1900, 6, 30)
    invalid_provision = {
        "provision_id": 3,
        "first_call_date": future_placeholder,
        "last_call_date": past_placeholder,
        "yes_no": "Maybe",
    }
    staging = land(
        agreement=[
            make_agreement(
                1,
                expire_date_calc=future_placeholder,
                extended_exp_date_calc=past_placeholder,
            ),
            make_agreement(2),
        ],
        agreement_tract=[
            make_tract(2, 1, **dict.fromkeys(TRACT_ACRES, -1)),
            make_tract(3, 1, gross_acres=0),
        ],
        provision=[
            invalid_provision,
            {
                "provision_id": 4,
                "provision_type_code": "BN",
                "provision_amount": 0,
                "yes_no": "no ",
            },
        ],
        payee=[(5, 4, -2), (6, 4, 2), (7, 4, None)],
    )
    assert_rows_equal(
        plausibility.implausible_values(spark, staging),
        [
            ("agreement", 1, "expire_date_calc", "placeholder_date", "2099-01-01"),
            (
                "agreement",
                1,
                "extended_exp_date_calc",
                "placeholder_date",
                "1900-06-30",
            ),
            *(
                ("agreement_tract", 2, column, "negative", "-1.00000000")
                for column in TRACT_ACRES
            ),
            ("provision", 3, "first_call_date", "placeholder_date", "2099-01-01"),
            ("provision", 3, "last_call_date", "placeholder_date", "1900-06-30"),
            ("provision", 3, "last_call_date", "before_first_call", "1900-06-30"),
            ("provision", 3, "yes_no", "neither_yes_nor_no", "Maybe"),
            ("provision", 4, "provision_amount", "not_positive", "0.00"),
            ("payee", 5, "payee_amount", "not_positive", "-2.00"),
        ],
    )
    assert len(TRACT_ACRES) == 8


def test_well_header_differences_include_wells_without_interest_lines(spark, land):
    interest_lines = [{"wi": 10}, None, {"wi": 20, "apo_nri_oil": 8}]
    wells = [
        {"asset_id": 1, "wi_calc": 30, "apo_nri_calc": 9, "interests": interest_lines},
        {"asset_id": 2, "ri_calc": 5, "interests": []},
        {"asset_id": 3, "orri_calc": 6},
        {"asset_id": 4, "wi_calc": 0},
    ]
    expected = [(1, "apo_nri", 9, 8), (2, "ri", 5, 0), (3, "orri", 6, 0)]
    assert_rows_equal(
        plausibility.well_header_differences(spark, land(asset=wells)), expected
    )


def test_reloaded_records_reference_lowest_id_among_duplicates(spark, land):
    staging = land(
        tract_doi=[
            make_doi_line(5, 10),
            make_doi_line(3, 10, owner_name="co "),
            make_doi_line(4, 11),
        ],
        payee=[(1, 7, 5, "A"), (2, 7, 5, "A"), (3, 7, 5, "A"), (4, 7, 6, "A")],
        cross_reference=[
            (1, "AGR", 1, None, "AST", 2, 0),
            (2, "AGR", 1, 0, "AST", 2, None),
        ],
    )
    expected = [
        ("tract_doi", 5, 3),
        ("payee", 2, 1),
        ("payee", 3, 1),
        ("cross_reference", 2, 1),
    ]
    assert_rows_equal(plausibility.reloaded_records(spark, staging), expected)


def test_oversubscribed_tracts_tolerates_rounding_error(spark, land):
    shares = [(10, "0.33333334")] * 3 + [(11, "0.5"), (11, "0.6"), (12, "1")]
    doi_lines = [
        make_doi_line(n, tract_id, interest_decimal=Decimal(share))
        for n, (tract_id, share) in enumerate(shares)
    ]
    doi_lines.append(make_doi_line(9, 12, interest_decimal=1, interest_type_code="WI"))
    staging = land(agreement_tract=[(10, 1), (11, 1), (12, 1)], tract_doi=doi_lines)
    assert_rows_equal(
        plausibility.oversubscribed_tracts(spark, staging), [(11, 1, 2, Decimal("1.1"))]
    )


def test_counts_tracts_with_invalid_codes_and_landgrid_gaps(spark, land):
    overrides = {"tract_status_code": "b ", "county": "y", "gross_acres": 40}
    tracts = [
        make_tract(10, 1),
        make_tract(11, 1, **overrides),
        make_tract(12, 1, **overrides),
        make_tract(13, 2, **overrides),
        make_tract(14, 2, sec="1"),
    ]
    staging = land(
        setup_list=SETUP_ROWS,
        agreement=[make_agreement(1), make_agreement(2)],
        agreement_tract=tracts,
    )
    assert_rows_equal(
        causes.invalid_code_combinations(spark, staging),
        [("LSE", "OG", "ALL", "B", 3, 2, 1)],
    )
    assert_rows_equal(
        causes.landgrid_gaps_by_county(spark, staging),
        [(None, "X", 2, 1, 1, 0.5), (None, "Y", 3, 3, 120, 1)],
    )


def test_payee_imbalance_requires_non_null_amounts_on_both_sides(spark, land):
    provisions = [
        {"provision_id": n, "agreement_id": 9, "provision_amount": 10}
        for n in (1, 2, 3)
    ]
    payees = [
        (1, 1, 4),
        (2, 1, Decimal("5.99")),
        (3, 1, None),
        (4, 2, 10),
        (5, 3, None),
    ]
    expected = [(1, 9, 10, Decimal("9.99"), Decimal("-0.01"), 3, 1)]
    assert_rows_equal(
        causes.payee_imbalances(spark, land(provision=provisions, payee=payees)),
        expected,
    )


def test_reports_well_feed_value_differences_and_unmatched_numbers(spark, land):
    wells = [
        {"asset_id": 1, "asset_number": "w1", "wi_calc": 5},
        (7, "W2"),
        (6, "W2"),
        (8, None),
    ]
    feed = [
        ("WELL", "W1 ", 5),
        ("WELL", "W1", 7, 1),
        ("WELL", "W1", 7),
        ("WELL", "W3", 1),
        ("WELL", None, 1),
    ]
    staging = land(asset=wells, acctg_feed=feed)
    assert_rows_equal(
        causes.well_value_differences(spark, staging),
        [(1, "wi", 7, 5, 2), (1, "orri", 1, 0, 1)],
    )
    expected_unmatched = [
        ("WELL", "W2", "staging", 2, 6),
        ("WELL", "W3", "feed", 1, None),
    ]
    assert_rows_equal(
        causes.accounting_unmatched_numbers(spark, staging), expected_unmatched
    )


def test_finds_fuzzy_owner_matches_and_duplicate_groups(spark, land):
    staged_owners = [
        (1, "A", "Ann Lee"),
        (2, "A", "Bo Ray"),
        (3, "B", "bo ray "),
        (4, "C", "Ann Lea"),
    ]
    staged_owners += [(5, "", ""), (6, "", "")]
    feed_owners = [
        ("C", "Ann Lea"),
        ("X", "ANN LEE"),
        ("X", "Anne Lee"),
        ("Y", "Bob Rey"),
        ("Z", "Bobby Roy"),
    ]
    feed = [
        {"feed_name": "OWNER", "owner_number": number, "owner_name": name}
        for number, name in feed_owners
    ]
    staging = land(land_owner=staged_owners, acctg_feed=feed)
    assert_rows_equal(
        owners.owner_match_candidates(spark, staging),
        [(1, "X", 0), (2, "Y", 2), (3, "Y", 2)],
    )
    assert_rows_equal(
        owners.duplicate_owner_groups(spark, staging), [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    )


def test_entity_links_are_treated_as_undirected_edges(spark, land):
    edges = [
        ("AGR", 1, "AST", 1),
        ("AGR", 2, "AST", 1),
        ("AGR", 2, "AGR", 3),
        ("AGR", 4, "AGR", 3),
    ]
    edges += [("AST", 7, "AST", 6)]
    links = [
        (n, src_type, src_id, None, dst_type, dst_id)
        for n, (src_type, src_id, dst_type, dst_id) in enumerate(edges)
    ]
    staging = land(
        agreement=[(1,), make_agreement(2), make_agreement(3), (4,), (5,)],
        cross_reference=links,
    )
    expected_groups = [("AGR", n, "AGR", 1, 5) for n in (1, 2, 3, 4)] + [
        ("AST", 1, "AGR", 1, 5)
    ]
    expected_groups += [("AST", n, "AST", 6, 2) for n in (6, 7)]
    assert_rows_equal(linked.linked_entity_groups(spark, staging), expected_groups)
    expected_reach = [
        ("AGR", 1, 0, 1),
        ("AST", 1, 1, 1),
        ("AGR", 2, 2, 1),
        ("AGR", 3, 1, 4),
        ("AGR", 4, 0, 4),
        ("AGR", 5, 0, 5),
    ]
    assert_rows_equal(linked.failure_reach(spark, staging), expected_reach)


def test_client_defaults_fill_only_nulls_and_assign_unique_bill_to_ids(
    spark, land, output
):
    billed = {
        "provision_id": 1,
        "paid_by_code": "",
        "jib_category_code": "LOE",
        "bill_tos": [None, {"bill_to_id": 5}],
    }
    unbilled = [
        {"provision_id": 2, "bill_tos": [{"bill_to_number": "OLD"}]},
        {"provision_id": 3},
    ]
    staging = land(
        provision=[billed, *unbilled], payee=[(1,), (2, None, None, None, " ")]
    )
    expected = [("provision", n, "COMP", "MISC", "CC4000", None, True) for n in (2, 3)]
    expected += [("provision", 1, "", "LOE", None, None, False)]
    expected += [
        ("payee", 1, None, None, None, "CHK", True),
        ("payee", 2, None, None, None, " ", False),
    ]
    assert_rows_equal(fix_client_defaults(spark, staging, output), expected)

    fixed_staging = staging.replacing(
        **{table: f"{output}/{table}.parquet" for table in ("provision", "payee")}
    )
    assert (
        len(
            set(
                collect_rows(
                    fixed_staging["bill_to"].rows.select("bill_to_id").dropna()
                )
            )
        )
        == 3
    )
    assert fix_client_defaults(spark, fixed_staging).where("changed").isEmpty()
