"""The land rule pack: 54 post-migration data quality checks for a land system.

Messages are stored in the log and used for comparison with earlier logs, so their wording must not change,
even where the spelling is inconsistent.
"""

from dataclasses import replace

from loadproof.land.layout import LAND_LAYOUT
from loadproof.operators.duplicates import NoDuplicates
from loadproof.operators.findings import CHECK, PASS
from loadproof.operators.links import Reciprocal
from loadproof.operators.reconcile import Comparison, Reconcile
from loadproof.operators.relation_checks import (
    ChildSumEquals,
    HasChild,
    HasChildRoles,
    References,
    Role,
    SentinelLookup,
    ValidCombination,
)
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
    missing_value_messages,
)
from loadproof.operators.table_checks import ManualItem, NotEmpty
from loadproof.plans.rules import Parent, Rule, RulePack, make_rule_factory

# Provision types that require a payment from the company.
PAYMENT_TYPES = [
    "BN",
    "COMPROY",
    "DBN",
    "DRILL",
    "EXT",
    "MIN",
    "MR",
    "P1",
    "RA",
    "RN",
    "ROWPAY",
    "ROY",
    "SI",
    "SPF",
    "SUR",
    "SURPAY",
    "SURPAYWELL",
    "MSPT",
]
PAYMENT_FILTER = {"provision_type_code": PAYMENT_TYPES}

# Filters for the client's own interest lines and for those of lessors (landowners who lease out the tract).
COMPANY_LINE_FILTER = {"company_int": 1}
LESSOR_LINE_FILTER = {"interest_type_code": "LESSOR"}

TRACT_NUMBER_DIGITS = 4

# Placeholder owner names on interest lines that record a rate and have no owner.
OWNERLESS_NAMES = ["ROYALTY RATE", "OVERRIDE BURDEN"]

# Interest types not allowed on a company line, as (type, tract status categories where it is invalid,
# suggested replacement). NPRI maps to itself, so those lines need manual review.
INVALID_COMPANY_INTEREST_TYPES = [
    ("ORRI", ["ORRI"], "COORRI"),
    ("NPRI", ["NPRI"], "NPRI"),
    ("MIN", ["MIN", "PARTMIN"], "COMIN"),
]

# Well interest columns in the accounting feed, with their labels. The well table stores each as <name>_calc.
WELL_MEASURES = {
    "wi": "WI",
    "orri": "ORRI",
    "ri": "RI",
    "nri_oil": "NRIOIL",
    "nri_gas": "NRIGas",
    "apo_wi": "APO_WI",
    "apo_nri": "APO_NRI",
}

# Join keys between a tract and the land grid, each mapped to its null sentinel.
GRID_COLUMNS = {
    "state_abbr": "NULL",
    "county": "NULL",
    "twp": 0,
    "twp_dir": "NULL",
    "rng": 0,
    "sec": "NULL",
    "survey": "NULL",
    "abstract": "NULL",
    "block": "NULL",
    "parcel_id": "NULL",
}

# Deduplication keys for well tracts, each mapped to its null sentinel.
WELL_TRACT_DEDUP_KEYS = {
    "asset_id": -1,
    "state_abbr": "",
    "county": "",
    "twp": 0,
    "twp_dir": "",
    "rng": 0,
    "rng_dir": "",
    "sec": "",
    "block": "",
    "abstract": "",
    "survey": "",
    "quartering": "",
    "asset_tract_legal": "",
    "lot": "",
}

# Share columns on a well's interest line.
INTEREST_SHARES = [
    "wi",
    "orri",
    "ri",
    "nri_oil",
    "nri_gas",
    "apo_wi",
    "apo_nri_oil",
    "apo_nri_gas",
    "apo_ori",
    "apo_ri",
    "bcp_wi",
    "acp_wi",
]

# Tract acreage columns, with their labels.
TRACT_ACRES = {
    "gross_acres": "GrossAcres",
    "gross_reported_acres": "GrossReportedAcres",
    "first_party_net_acres_calc": "FirstPartyNetAcresCalc",
    "group_net_acres_calc": "GroupNetAcresCalc",
    "company_net_acres_calc": "CompanyNetAcresCalc",
    "company_nria_calc": "CompanyNRIACalc",
    "responsible_net_acres_calc": "ResponsibleNetAcresCalc",
    "net_mineral_acres_calc": "NetMineralAcresCalc",
}

# An agreement's primary term columns, with their labels.
PRIMARY_TERM = {
    "term": "Term",
    "term_unit": "TermUnit",
    "expire_date_calc": "ExpireDateCalc",
}

AGREEMENT_CODES = ["class_code", "type_code", "rights_type_code"]
COMBINATION_CODES = [*AGREEMENT_CODES, "tract_status_code"]

# Checklist items for an interest line's own fields, then all items that can be evaluated one line at a time.
INTEREST_LINE_FIELDS = ["doi_billing", "doi_conveyed", "doi_owner_number"]
SINGLE_LINE_CHECKS = [*INTEREST_LINE_FIELDS, "doi_company_code"]

# Checks shared with repairs, streams and late-arriving loads.
WELL_TRACT_DUPLICATE_CHECK = NoDuplicates(
    list(WELL_TRACT_DEDUP_KEYS),
    "Duplicate records found in AssetTract",
    sentinels=WELL_TRACT_DEDUP_KEYS,
)
RECIPROCAL_LINK_CHECK = Reciprocal(
    source=["parent_type_code", "parent_id", "parent_tract_id"],
    target=["child_type_code", "child_id", "child_tract_id"],
    source_message=(
        "Entity ({parent_type_code}, {parent_id}, {parent_tract_id}) appears only as parent and not as child"
    ),
    target_message=(
        "Entity ({child_type_code}, {child_id}, {child_tract_id}) appears only as Child and not as Parent"
    ),
    sentinels={"parent_tract_id": 0, "child_tract_id": 0},
)
LESSOR_AND_COMPANY_CHECK = HasChildRoles(
    "tract_doi",
    on="agreement_tract_id",
    roles=[
        Role(LESSOR_LINE_FILTER, "No LESSOR entry for this AgreementTract"),
        Role(COMPANY_LINE_FILTER, "No CompanyInt entry for this AgreementTract"),
    ],
    fan_out=True,
)


def _build_tract_number_check(area: str) -> FixedDigits:
    message = (
        f"{area}Number is not exactly four digits or contains non-numeric characters"
    )
    return FixedDigits("tract_number", TRACT_NUMBER_DIGITS, message)


def _build_setup_rules() -> list[Rule]:
    basin_rule = make_rule_factory("AreaGeoBasin", "geo_basin")
    hierarchy_rule = make_rule_factory("AreaHierarchy", "hierarchy")
    return [
        Rule(
            "Company",
            "company_loaded",
            "company",
            NotEmpty("Company table is not populated"),
        ),
        basin_rule("basin_loaded", NotEmpty("AreaGeoBasin table has no records")),
        basin_rule(
            "basin_has_formation",
            HasChild(
                "formation",
                on={"setup_id": "geo_basin_id"},
                message="No associated record in AreaGeoBasinFormation",
                fan_out=True,
            ),
        ),
        hierarchy_rule("hierarchy_loaded", NotEmpty("AreaHierarchy table is empty")),
        hierarchy_rule(
            "hierarchy_basin", Required("geo_basin_id", "GeoBasin is missing")
        ),
        Rule("Document", "document_review", None, ManualItem("View in the UI")),
    ]


def _build_agreement_rules() -> list[Rule]:
    rule = make_rule_factory("Agreement", "agreement")
    return [
        rule(
            "agreement_name",
            PopulatedIff(
                "agreement_name",
                when={"class_code": "CON"},
                missing_message="AgreementName is not populated for CON AgreementClassCode",
                unexpected_message="AgreementName is populated for non-CON AgreementClassCode",
                undecided_message=PASS,
            ),
        ),
        rule(
            "agreement_terms",
            RequiredTiered(
                required=missing_value_messages(**PRIMARY_TERM),
                expected=missing_value_messages(
                    extended_term="ExtendedTerm",
                    extended_term_unit="ExtendedTermUnit",
                    extended_exp_date_calc="ExtendedExpDateCalc",
                ),
                check_prefix="Refer to source data: ",
            ),
        ),
        # The status is a tract-level column, so an agreement is validated once per tract.
        Rule(
            "Agreement",
            "agreement_codes",
            "agreement_tract",
            ValidCombination(
                "code_combination",
                on=COMBINATION_CODES,
                message=(
                    "Invalid combination of AgreementClassCode, AgreementTypeCode, AgreementRightsTypeCode, "
                    "and AgreementTractStatusCode"
                ),
                fan_out=True,
                silent_pass=True,
            ),
            parents=[Parent("agreement", on="agreement_id", columns=AGREEMENT_CODES)],
            record_id="agreement_id",
        ),
    ]


def _build_tract_rules() -> list[Rule]:
    rule = make_rule_factory("AgreementTract", "agreement_tract")
    formation_labels = {
        "formation_from_calc": "FormationsFromCalc",
        "formation_to_calc": "FormationsToCalc",
        "formations_calc": "FormationsCalc",
    }
    acreage_upper_bounds = [
        ("net_mineral_acres_calc", "gross_acres"),
        ("first_party_net_acres_calc", "gross_acres"),
        ("company_net_acres_calc", "net_mineral_acres_calc"),
    ]
    return [
        rule(
            "tract_area",
            Required(
                "area_id", "AgreementTract is not tied to an Area (AreaID is missing)"
            ),
        ),
        rule("tract_acreage", RequiredAll(missing_value_messages(**TRACT_ACRES))),
        rule(
            "tract_net_vs_gross", OrderedPairs(acreage_upper_bounds, labels=TRACT_ACRES)
        ),
        rule(
            "tract_formations", RequiredAll(missing_value_messages(**formation_labels))
        ),
        rule(
            "tract_landgrid",
            SentinelLookup(
                "landgrid",
                on=list(GRID_COLUMNS),
                message="Map references are inconsistent with the legal matrix",
                fan_out=True,
                sentinels=GRID_COLUMNS,
            ),
        ),
        rule("tract_lessor_and_company", LESSOR_AND_COMPANY_CHECK),
        rule("agreement_tract_number", _build_tract_number_check("AgreementTract")),
    ]


def _build_interest_line_rules() -> list[Rule]:
    rule = make_rule_factory("AgreementTractDOI", "tract_doi")
    forbidden_pairs = [
        Ban(
            {
                "tract_status_category_code": categories,
                "interest_type_code": invalid_type,
            },
            "{agreement_id}-{tract_number}: Bad combination of tract status category and interest type "
            f"({{interest_type_code}} should be {suggested_type})",
        )
        for invalid_type, categories, suggested_type in INVALID_COMPANY_INTEREST_TYPES
    ]
    return [
        rule(
            "doi_interest_type",
            ForbiddenPairs(forbidden_pairs),
            only=COMPANY_LINE_FILTER,
            parents=[
                Parent(
                    "agreement_tract",
                    "agreement_tract_id",
                    ["agreement_id", "tract_number", "tract_status_code"],
                ),
                Parent("agreement", "agreement_id"),
                Parent(
                    "tract_status", "tract_status_code", ["tract_status_category_code"]
                ),
            ],
            distinct=True,
        ),
        rule(
            "doi_billing", Required("billing_decimal", "BillingDecimal not populated")
        ),
        rule(
            "doi_conveyed",
            Required("conveyed_decimal", "ConveyedDecimal not populated"),
        ),
        rule(
            "doi_owner_number",
            RequiredUnless(
                "owner_number",
                {"owner_name": OWNERLESS_NAMES},
                "OwnerNumber not populated",
            ),
        ),
        rule(
            "doi_company_code",
            References(
                "company",
                on={"owner_name": "company_code"},
                message="OwnerName does not match any CompanyCode in the Company table",
                fan_out=True,
            ),
            only=COMPANY_LINE_FILTER,
        ),
    ]


def _build_provision_rules() -> list[Rule]:
    rule = make_rule_factory("AgreementProvision", "provision")
    schedule_messages = missing_value_messages(
        first_call_date="FirstCallDate",
        last_call_date="LastCallDate",
        frequency="Frequency",
        frequency_unit="FrequencyUnit",
    )
    return [
        rule("provision_yes_no", Required("yes_no", "YesNo field is not populated")),
        rule("provision_schedule", RequiredAll(schedule_messages), only=PAYMENT_FILTER),
        rule(
            "provision_amount",
            Required(
                "provision_amount",
                "AgreementProvisionTypeCode has no ProvisionAmount populated for a payment",
            ),
            only=PAYMENT_FILTER,
        ),
        rule(
            "provision_has_payee",
            HasChild(
                "payee",
                on="provision_id",
                message="No associated record in AgreementPayee for payment provision",
                fan_out=True,
            ),
            only=PAYMENT_FILTER,
        ),
        rule(
            "provision_payee_total",
            ChildSumEquals(
                "payee",
                on="provision_id",
                total="provision_amount",
                part="payee_amount",
                message="Sum of PayeeAmount does not equal ProvisionAmount",
            ),
            logged=False,
        ),
        rule(
            "provision_paid_by",
            Required("paid_by_code", "AgreementPaidByCode is missing"),
            logged=False,
        ),
        rule(
            "provision_bill_to",
            HasElement(
                "bill_tos",
                "No associated record in AgreementProvisionBillTo",
                field="bill_to_id",
            ),
            logged=False,
        ),
        rule(
            "provision_jib",
            Required("jib_category_code", "AgreementJIBCategoryCode is missing"),
            logged=False,
        ),
    ]


def _build_payee_rules() -> list[Rule]:
    rule = make_rule_factory("AgreementPayee", "payee")
    unknown_owner_message = (
        "OwnerNumber does not match any OwnerNumber in the Owner table"
    )
    return [
        rule(
            "payee_owner",
            References("land_owner", on="owner_number", message=unknown_owner_message),
        ),
        rule(
            "payee_method",
            Required("payment_method_code", "PaymentMethodCode is missing"),
        ),
    ]


def _build_unit_rules() -> list[Rule]:
    unit_rule = make_rule_factory("Area", "land_area")
    tract_rule = make_rule_factory("AreaTract", "area_tract")
    unit_messages = {
        "area_name": "AreaName is NULL; ",
        "area_legal": "AreaLegal is NULL; ",
        "area_description": "AreaDescription is missing; ",
    }
    tract_messages = missing_value_messages(
        state_abbr="StateAbbr",
        county="County",
        tract_legal="TractLegal",
        allocation_factor="AllocationFactor",
    )
    return [
        unit_rule(
            "area_has_team",
            HasElement("team_ids", "Areas are missing from AreaTeam", fan_out=True),
        ),
        unit_rule(
            "area_hierarchy", Required("hierarchy_id", "AreaHierarchyID is missing")
        ),
        unit_rule("area_fields", RequiredAll(unit_messages)),
        unit_rule(
            "area_tracts", HasElement("tracts", "No associated record in AreaTract")
        ),
        tract_rule("area_tracts", RequiredAll(tract_messages), distinct=True),
        tract_rule(
            "area_tract_number", _build_tract_number_check("AreaTract"), distinct=True
        ),
    ]


def _build_well_rules() -> list[Rule]:
    well_rule = make_rule_factory("Asset", "asset")
    tract_rule = make_rule_factory("AssetTract", "asset_tract")
    interest_rule = make_rule_factory("AssetInterest", "asset_interest")
    well_messages = missing_value_messages(
        asset_name="AssetName",
        asset_class_code="AssetClassCode",
        asset_type_code="AssetTypeCode",
        asset_status_code="AssetStatusCode",
        area_id="AreaID",
    )
    percentage_columns = [
        "wi_calc",
        "orri_calc",
        "ri_calc",
        "nri_oil_calc",
        "nri_gas_calc",
    ]
    tract_messages = missing_value_messages(
        state_abbr="StateAbbr",
        county="County",
        asset_tract_legal="AssetTractLegal",
        allocation_factor="AllocationFactor",
    )
    interest_messages = {
        "wi": "WI is missing; ",
        "orri": "ORRI is missing; ",
        "ri": "RI is NULL; ",
        "nri_oil": "NRIOIL is missing; ",
        "nri_gas": "NRIGAS is missing; ",
    }
    return [
        well_rule("asset_fields", RequiredAll(well_messages)),
        well_rule(
            "asset_api_number",
            FixedDigits("api_number", 14, "Incorrect APINumber formatting"),
        ),
        well_rule(
            "asset_interest_cap",
            SumAtMost(percentage_columns, 100, "Sum of interest values exceeds 100%"),
        ),
        well_rule(
            "asset_area",
            References("land_area", on="area_id", message="Indexed Area is missing"),
        ),
        tract_rule("asset_tract_fields", RequiredAll(tract_messages)),
        tract_rule("asset_tract_duplicates", WELL_TRACT_DUPLICATE_CHECK),
        tract_rule("asset_tract_number", _build_tract_number_check("AssetTract")),
        interest_rule("interest_fields", RequiredAll(interest_messages)),
        interest_rule(
            "interest_duplicates",
            NoDuplicates(
                ["asset_id", *INTEREST_SHARES],
                "Duplicate interest records found in AssetInteres",
            ),
        ),
        Rule(
            "CrossReference", "xref_both_ways", "cross_reference", RECIPROCAL_LINK_CHECK
        ),
    ]


def _build_owner_rules() -> list[Rule]:
    rule = make_rule_factory("Owner", "land_owner")
    return [
        rule("owner_number", Required("owner_number", "OwnerNumber is missing")),
        rule(
            "owner_has_address",
            HasElement(
                "address_ids", "Owner has no associated address in OwnerAddress"
            ),
        ),
    ]


def _build_accounting_rules() -> list[Rule]:
    well_reconciliation = Reconcile(
        "well_feed",
        on={"asset_number": "well_number"},
        compare=[
            Comparison(f"{name}_calc", name, f"Unequal {label}; ")
            for name, label in WELL_MEASURES.items()
        ],
        missing_in_feed="Well number missing in ETL table; ",
        missing_in_table="Asset number missing in Asset table; ",
        null_as=0,
    )
    owner_reconciliation = Reconcile(
        "owner_feed",
        on="owner_number",
        compare=[Comparison("owner_name", "owner_name", "Unequal OwnerName; ")],
        missing_in_feed="Owner missing in ETL table; ",
        missing_in_table="Owner missing in Owner table; ",
        skip_if_empty=True,
    )
    well_feed_not_empty = NotEmpty(
        "etl.Acctg_WELL_Data is empty; follow up with client", CHECK, silent_pass=True
    )
    owner_feed_not_empty = NotEmpty(
        "etl.Acctg_Owner_Data is empty; follow up with client", CHECK
    )
    return [
        Rule("AssetInterest", "well_accounting", "well_feed", well_feed_not_empty),
        Rule("Asset", "well_accounting", "asset", well_reconciliation),
        Rule("Owner", "owner_accounting", "owner_feed", owner_feed_not_empty),
        Rule("Owner", "owner_accounting", "land_owner", owner_reconciliation),
    ]


_MISSING_VALUE_GUIDANCE = (
    "Where the old system has no value, agree on a default with the client."
)
_DEFAULT_OR_WAIVE_GUIDANCE = "Agree on a default with the client, or waive this item in the client's configuration."
_UNIT_ROUTING_GUIDANCE = "Work reaches a team through its units: each tract needs a unit, and each unit a team."

GUIDANCE = {
    "company_loaded": "If the old system does not list the client's companies, ask the client for them.",
    "document_review": (
        "Open a few documents in the application; spreadsheets and TIFF images can only be downloaded.\n"
        "A file is found only at its recorded path and under the name <document id>_<file name>."
    ),
    "agreement_terms": (
        "An expiration date is computed from a term and its unit, so fill those in first.\n"
        "Not every agreement can be extended; the old system says which can."
    ),
    "agreement_codes": "The application shows unlisted combinations as blank. Map the codes or extend the list.",
    "tract_area": _UNIT_ROUTING_GUIDANCE,
    "tract_net_vs_gross": "Net acres are computed from the tract's interest lines; look for the cause there.",
    "tract_formations": "Where depths are not yet verified, '* to BSMT' (surface to basement) is acceptable.",
    "tract_landgrid": "Many misses in one county suggest that the client keeps a grid of its own there.",
    "doi_interest_type": "A company's own share takes the company form of the type, such as COORRI for ORRI.",
    "doi_billing": "Without a figure from the client, use the line's interest decimal.",
    "doi_conveyed": "Without a figure from the client, use 1.",
    "provision_paid_by": _MISSING_VALUE_GUIDANCE,
    "provision_bill_to": _DEFAULT_OR_WAIVE_GUIDANCE,
    "provision_jib": _DEFAULT_OR_WAIVE_GUIDANCE,
    "payee_owner": "Only a loaded owner can be paid. A client without owner numbers can waive the missing ones.",
    "payee_method": _MISSING_VALUE_GUIDANCE,
    "area_has_team": _UNIT_ROUTING_GUIDANCE,
    "area_tracts": "A unit's tract needs a state, a county and a legal description. Its allocation is normally 100.",
    "asset_fields": "A well needs a name, a class, a type, a status and a unit.",
    "asset_interest_cap": "The totals come from the well's interest lines, unless the client prefers accounting's.",
    "interest_duplicates": "A few equal lines may be genuine, so ask the client. Many point to a repeated load.",
    "xref_both_ways": (
        "A link shows only on the screen of its parent end.\n"
        "Look for it on both the well's screen and the agreement's."
    ),
    "owner_accounting": "Payments to an owner whose number accounting does not know cannot be made.",
}

LAND_RULES = RulePack(
    rules=[
        *_build_setup_rules(),
        *_build_agreement_rules(),
        *_build_tract_rules(),
        *_build_interest_line_rules(),
        *_build_provision_rules(),
        *_build_payee_rules(),
        *_build_unit_rules(),
        *_build_well_rules(),
        *_build_owner_rules(),
        *_build_accounting_rules(),
    ],
    guidance=GUIDANCE,
)


def _to_child_table_rule(rule: Rule) -> Rule:
    """Convert a `HasElement` rule on an array column to a `HasChild` rule. Other rules are returned unchanged."""
    if not isinstance(check := rule.check, HasElement):
        return rule
    name, child = next(
        item for item in LAND_LAYOUT.inputs.items() if item[1].elements == check.column
    )
    return replace(
        rule,
        check=HasChild(
            name, child.parent_column, check.message, check.fan_out, having=check.field
        ),
    )


# The same checks for `loadproof.land.layout.SEPARATE_LAYOUT`.
SEPARATE_TABLE_RULES = replace(
    LAND_RULES, rules=[_to_child_table_rule(rule) for rule in LAND_RULES.rules]
)
