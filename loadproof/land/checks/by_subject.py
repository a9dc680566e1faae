"""Run small groups of related checks and return their findings.

Every function returns ``area``, ``checklist``, ``record_id``, ``status`` and ``message``, including passing
findings, exactly as the audit would write them. The checks are defined in `loadproof.land.rules`.
"""

from pyspark.sql import DataFrame, SparkSession

from loadproof.land.layout import Source, open_staging
from loadproof.land.rules import INTEREST_LINE_FIELDS, LAND_RULES


def run_checks(spark: SparkSession, source: Source, *checklists: str) -> DataFrame:
    """Run the given checklist items from the land rule pack and return their findings."""
    return LAND_RULES.select(*checklists).log_rows(open_staging(spark, source))


def check_setup_loaded(spark: SparkSession, source: Source) -> DataFrame:
    """Check that companies, basins and hierarchies are loaded, and add a reminder to spot-check documents manually."""
    return run_checks(
        spark,
        source,
        "company_loaded",
        "basin_loaded",
        "hierarchy_loaded",
        "document_review",
    )


def check_basins_and_hierarchies(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each basin has formations and each hierarchy references a basin."""
    return run_checks(spark, source, "basin_has_formation", "hierarchy_basin")


def check_agreement_name(spark: SparkSession, source: Source) -> DataFrame:
    """Check that contracts have a name and other agreements do not."""
    return run_checks(spark, source, "agreement_name")


def check_agreement_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each agreement has a complete primary term, and flag missing extension terms for manual review."""
    return run_checks(spark, source, "agreement_terms")


def check_agreement_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Check that an agreement's class, type and rights form an allowed combination with each of its tracts' statuses."""
    return run_checks(spark, source, "agreement_codes")


def check_tract_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each agreement tract has a unit, all acreage values and formations."""
    return run_checks(spark, source, "tract_area", "tract_acreage", "tract_formations")


def check_tract_net_vs_gross(spark: SparkSession, source: Source) -> DataFrame:
    """Check that a tract's net acres do not exceed its gross acres, and company acres do not exceed its net acres."""
    return run_checks(spark, source, "tract_net_vs_gross")


def check_tract_landgrid(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each agreement tract is on the land grid. Emits one passing finding per matching grid row."""
    return run_checks(spark, source, "tract_landgrid")


def check_tract_lessor_and_company(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each agreement tract has a lessor line and a company line. Emits one finding per such pair."""
    return run_checks(spark, source, "tract_lessor_and_company")


def check_tract_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Check that agreement, well and unit tract numbers have exactly four digits."""
    return run_checks(
        spark,
        source,
        "agreement_tract_number",
        "asset_tract_number",
        "area_tract_number",
    )


def check_doi_interest_type(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each company line has the interest type required by its tract's status category."""
    return run_checks(spark, source, "doi_interest_type")


def check_doi_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each interest line has billing and conveyed decimals and, if it has an owner, an owner number."""
    return run_checks(spark, source, *INTEREST_LINE_FIELDS)


def check_doi_company_code(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the owner name on each company line is one of the client's company codes."""
    return run_checks(spark, source, "doi_company_code")


def check_provision_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each provision has a yes/no value and each payment has a schedule and an amount."""
    return run_checks(
        spark, source, "provision_yes_no", "provision_schedule", "provision_amount"
    )


def check_provision_has_payee(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each payment has a payee. Emits one passing finding per payee."""
    return run_checks(spark, source, "provision_has_payee")


def provision_side_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Run the provision checks excluded from the log: payee total, payer, bill-to and billing category."""
    return LAND_RULES.side_checks().log_rows(open_staging(spark, source))


def check_payees(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each payee is a loaded owner and has a payment method."""
    return run_checks(spark, source, "payee_owner", "payee_method")


def check_area_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each unit has a team, a hierarchy, a name, a legal description and a description."""
    return run_checks(spark, source, "area_has_team", "area_hierarchy", "area_fields")


def check_area_tracts(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each unit has tracts, each with a state, a county, a legal description and an allocation."""
    return run_checks(spark, source, "area_tracts")


def check_asset_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each well has a name and codes, and belongs to an existing unit."""
    return run_checks(spark, source, "asset_fields", "asset_area")


def check_asset_values(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each well's API number has 14 digits and its interests sum to at most 100 percent."""
    return run_checks(spark, source, "asset_api_number", "asset_interest_cap")


def check_asset_tract_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each well tract has a state, a county, a legal description and an allocation."""
    return run_checks(spark, source, "asset_tract_fields")


def check_asset_tract_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Check for duplicate well tracts."""
    return run_checks(spark, source, "asset_tract_duplicates")


def check_asset_interests(spark: SparkSession, source: Source) -> DataFrame:
    """Check each well's interest lines for missing values and duplicates."""
    return run_checks(spark, source, "interest_fields", "interest_duplicates")


def check_well_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile wells and their seven interests with the accounting well feed, in both directions."""
    return run_checks(spark, source, "well_accounting")


def check_cross_references(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each link has a reverse link. Only failures are reported, once per endpoint."""
    return run_checks(spark, source, "xref_both_ways")


def check_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each owner has a number and an address."""
    return run_checks(spark, source, "owner_number", "owner_has_address")


def check_owner_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile owners and their names with the accounting owner feed, in both directions."""
    return run_checks(spark, source, "owner_accounting")
