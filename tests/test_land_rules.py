"""Edge cases for the land rules, with hand-computed expected results. All names and numbers are synthetic."""

from loadproof.land.checks.by_subject import run_checks
from loadproof.operators.report import build_review_report
from tests.support import assert_rows_equal


def findings(staging, checklist):
    return run_checks(staging.spark, staging, checklist).select(
        "record_id", "status", "message"
    )


def test_agreement_without_class_fails_with_pass_message(land):
    assert_rows_equal(
        findings(land(agreement=[{"agreement_id": 1}]), "agreement_name"),
        [(1, "FAIL", "PASS")],
    )


def test_codes_fail_once_per_invalid_tract_and_pass_with_null_message(spark, land):
    codes = {"class_code": "LSE", "type_code": "OG", "rights_type_code": "ALL"}
    staging = land(
        agreement=[{"agreement_id": n, **codes} for n in (1, 2, 3)],
        agreement_tract=[
            (1, 1, None, "OLD"),
            (2, 1, None, None),
            (3, 2, None, "hbp "),
            (4, 99, None, "OLD"),
        ],
        setup_list=[
            {
                "setup_id": 1,
                "list_name": "CODE_COMBINATION",
                "tract_status_code": "HBP",
                **codes,
            }
        ],
    )
    log_df = run_checks(spark, staging, "agreement_codes")
    assert_rows_equal(
        log_df.select("record_id", "status"), [(1, "FAIL"), (1, "FAIL"), (2, "PASS")]
    )
    (report_row,) = build_review_report(log_df).collect()
    assert report_row.example_ids == "1; 1"
    assert report_row.message_digest.endswith("AgreementTractStatusCode\n")


def test_status_in_two_categories_yields_pass_and_fail_for_company_line(land):
    status = {"list_name": "TRACT_STATUS", "tract_status_code": "S"}
    categories = enumerate(["PARTMIN", "min ", "INACT"])
    staging = land(
        agreement=[{"agreement_id": 2**40}],
        agreement_tract=[(1, 2**40, None, "S")],
        tract_doi=[
            (1, 1, "min", 1),
            (2, 1, "COMIN", 1),
            (3, 1, "MIN", 0),
            (4, 99, "MIN", 1),
        ],
        setup_list=[
            {"setup_id": n, "tract_status_category_code": category, **status}
            for n, category in categories
        ],
    )
    message = f"{2**40}-: Bad combination of tract status category and interest type (min should be COMIN)"
    expected = [(1, "FAIL", message), (1, "PASS", "PASS"), (2, "PASS", "PASS")]
    assert_rows_equal(findings(staging, "doi_interest_type"), expected)


def test_amount_is_required_only_for_payments(land):
    staging = land(provision=[(1, None, "bn "), (2, None, "PUGH"), (3, None, None)])
    assert_rows_equal(
        findings(staging, "provision_amount").drop("message"), [(1, "FAIL")]
    )


def test_empty_feeds_fail_all_wells_but_skip_owners(land):
    staging = land(
        asset=[{"asset_id": 1, "asset_number": "W1", "wi_calc": 5}],
        land_owner=[(1, "O1", "Ann")],
    )
    assert_rows_equal(
        findings(staging, "well_accounting"),
        [
            (None, "CHECK", "etl.Acctg_WELL_Data is empty; follow up with client"),
            (1, "FAIL", "Well number missing in ETL table; Unequal WI; "),
        ],
    )
    assert_rows_equal(
        findings(staging, "owner_accounting"),
        [(None, "CHECK", "etl.Acctg_Owner_Data is empty; follow up with client")],
    )


def test_duplicate_checks_treat_null_as_zero_for_well_tracts_but_not_interest_lines(
    land,
):
    lines = [{"asset_interest_id": 7}, {"asset_interest_id": 9, "bcp_wi": 0}]
    tracts = [{"asset_tract_id": 7}, {"asset_tract_id": 9, "twp": 0}]
    staging = land(asset=[{"asset_id": 1, "interests": lines}], asset_tract=tracts)
    assert_rows_equal(
        findings(staging, "asset_tract_duplicates").drop("message"), [(7, "FAIL")]
    )
    assert_rows_equal(
        findings(staging, "interest_duplicates").drop("message"),
        [(7, "PASS"), (9, "PASS")],
    )


def test_one_way_link_reports_raw_values_of_both_endpoints(land):
    assert_rows_equal(
        findings(
            land(cross_reference=[(1, "agr ", 12345678, None, None, 2, 0)]),
            "xref_both_ways",
        ),
        [
            (
                1,
                "FAIL",
                "Entity (agr , 12345678, NULL) appears only as parent and not as child",
            ),
            (1, "FAIL", "Entity (, 2, 0) appears only as Child and not as Parent"),
        ],
    )
