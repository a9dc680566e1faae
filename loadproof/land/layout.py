"""Staging layouts for a land system: the audit's 24 inputs, stored in twelve tables or one table per input.

An *agreement* (a lease, contract or deed) covers *tracts* of land. Each tract is shared among owners by
its division of interest, one *interest line* (``tract_doi``) per owner. An agreement's *provisions* are
its obligations, mostly payments made to *payees*. A *unit* (``land_area``) groups tracts and *wells*
(``asset``), and *cross references* link wells with agreements.
"""

from pyspark.sql import SparkSession

from loadproof.sources.staging import Input, Layout, Staging

_SHARE_TYPE = "decimal(18,8)"
_MONEY_TYPE = "decimal(18,2)"
_LOCATION_SCHEMA = """
    state_abbr string, county string, twp int, twp_dir string, rng int, rng_dir string,
    sec string, survey string, abstract string, block string"""

# Schemas for the parent tables with array columns, their array elements, and the well feed.
_PROVISION_SCHEMA = f"""
    provision_id bigint, agreement_id bigint, provision_type_code string, yes_no string,
    first_call_date date, last_call_date date, frequency int, frequency_unit string,
    provision_amount {_MONEY_TYPE}, paid_by_code string, jib_category_code string"""
_BILL_TO_SCHEMA = "bill_to_id bigint, bill_to_number string"
_UNIT_SCHEMA = "area_id bigint, hierarchy_id bigint, area_name string, area_legal string, area_description string"
_UNIT_TRACT_SCHEMA = f"""
    area_tract_id bigint, tract_number string, state_abbr string, county string,
    tract_legal string, allocation_factor {_SHARE_TYPE}"""
_WELL_SCHEMA = f"""
    asset_id bigint, asset_number string, asset_name string, asset_class_code string,
    asset_type_code string, asset_status_code string, area_id bigint, api_number string,
    wi_calc {_SHARE_TYPE}, orri_calc {_SHARE_TYPE}, ri_calc {_SHARE_TYPE}, nri_oil_calc {_SHARE_TYPE}, nri_gas_calc {_SHARE_TYPE},
    apo_wi_calc {_SHARE_TYPE}, apo_nri_calc {_SHARE_TYPE}"""
_WELL_INTEREST_SCHEMA = f"""
    asset_interest_id bigint, wi {_SHARE_TYPE}, orri {_SHARE_TYPE}, ri {_SHARE_TYPE}, nri_oil {_SHARE_TYPE},
    nri_gas {_SHARE_TYPE}, apo_wi {_SHARE_TYPE}, apo_nri_oil {_SHARE_TYPE}, apo_nri_gas {_SHARE_TYPE}, apo_ori {_SHARE_TYPE},
    apo_ri {_SHARE_TYPE}, bcp_wi {_SHARE_TYPE}, acp_wi {_SHARE_TYPE}"""
_OWNER_SCHEMA = (
    "owner_id bigint, owner_number string, owner_name string, active_flag int"
)
_WELL_FEED_SCHEMA = f"""
    well_number string, wi {_SHARE_TYPE}, orri {_SHARE_TYPE}, ri {_SHARE_TYPE}, nri_oil {_SHARE_TYPE},
    nri_gas {_SHARE_TYPE}, apo_wi {_SHARE_TYPE}, apo_nri {_SHARE_TYPE}"""

SCHEMAS = {
    "agreement": """
        agreement_id bigint, class_code string, type_code string, rights_type_code string,
        agreement_name string, term int, term_unit string, expire_date_calc date,
        extended_term int, extended_term_unit string, extended_exp_date_calc date""",
    "agreement_tract": f"""
        agreement_tract_id bigint, agreement_id bigint, tract_number string, tract_status_code string,
        area_id bigint, gross_acres {_SHARE_TYPE}, gross_reported_acres {_SHARE_TYPE},
        first_party_net_acres_calc {_SHARE_TYPE}, group_net_acres_calc {_SHARE_TYPE}, company_net_acres_calc {_SHARE_TYPE},
        company_nria_calc {_SHARE_TYPE}, responsible_net_acres_calc {_SHARE_TYPE}, net_mineral_acres_calc {_SHARE_TYPE},
        formation_from_calc string, formation_to_calc string, formations_calc string,
        {_LOCATION_SCHEMA}, parcel_id string""",
    "tract_doi": f"""
        doi_id bigint, agreement_tract_id bigint, interest_type_code string, company_int int,
        owner_number string, owner_name string, interest_decimal {_SHARE_TYPE}, billing_decimal {_SHARE_TYPE},
        conveyed_decimal {_SHARE_TYPE}, extracted_at timestamp_ntz""",
    "provision": f"{_PROVISION_SCHEMA}, bill_tos array<struct<{_BILL_TO_SCHEMA}>>",
    "payee": f"""
        payee_id bigint, provision_id bigint, payee_amount {_MONEY_TYPE}, owner_number string,
        payment_method_code string""",
    "land_area": f"{_UNIT_SCHEMA}, team_ids array<bigint>, tracts array<struct<{_UNIT_TRACT_SCHEMA}>>",
    "asset": f"{_WELL_SCHEMA}, interests array<struct<{_WELL_INTEREST_SCHEMA}>>",
    "asset_tract": f"""
        asset_tract_id bigint, asset_id bigint, tract_number string, {_LOCATION_SCHEMA},
        quartering string, lot string, asset_tract_legal string, allocation_factor {_SHARE_TYPE}""",
    "cross_reference": """
        cross_reference_id bigint, parent_type_code string, parent_id bigint, parent_tract_id bigint,
        child_type_code string, child_id bigint, child_tract_id bigint""",
    "land_owner": f"{_OWNER_SCHEMA}, address_ids array<bigint>",
    "acctg_feed": f"feed_name string, {_WELL_FEED_SCHEMA}, owner_number string, owner_name string, extracted_at timestamp_ntz",
    "setup_list": f"""
        setup_id bigint, list_name string, display_name string, company_code string, class_code string,
        type_code string, rights_type_code string, tract_status_code string,
        tract_status_category_code string, geo_basin_id bigint, {_LOCATION_SCHEMA}, parcel_id string""",
}

# Tables used directly as inputs, mapped to their id columns.
RECORD_TABLES = {
    "agreement": "agreement_id",
    "agreement_tract": "agreement_tract_id",
    "tract_doi": "doi_id",
    "provision": "provision_id",
    "payee": "payee_id",
    "land_area": "area_id",
    "asset": "asset_id",
    "asset_tract": "asset_tract_id",
    "cross_reference": "cross_reference_id",
    "land_owner": "owner_id",
}

# Type codes for cross reference endpoints, and the entity and tract tables that each code refers to.
AGREEMENT_END, WELL_END = "AGR", "AST"
LINKED_TABLES = {
    AGREEMENT_END: ("agreement", "agreement_tract"),
    WELL_END: ("asset", "asset_tract"),
}

# Lookup tables, mapped to the non-id columns that the audit reads.
_SETUP_LIST_SCHEMAS = {
    "company": ["company_code string"],
    "code_combination": [
        "class_code string, type_code string, rights_type_code string, tract_status_code string"
    ],
    "tract_status": ["tract_status_code string, tract_status_category_code string"],
    "geo_basin": [],
    "formation": ["geo_basin_id bigint"],
    "hierarchy": ["geo_basin_id bigint"],
    "landgrid": [_LOCATION_SCHEMA, "parcel_id string"],
}

LAND_LAYOUT = Layout(
    schemas=SCHEMAS,
    inputs={
        **{
            table: Input(table, id_column, unique_ids=True)
            for table, id_column in RECORD_TABLES.items()
        },
        "bill_to": Input(
            "provision", "bill_to_id", elements="bill_tos", parent_column="provision_id"
        ),
        "area_team": Input(
            "land_area", "team_id", elements="team_ids", parent_column="area_id"
        ),
        "area_tract": Input(
            "land_area", "area_tract_id", elements="tracts", parent_column="area_id"
        ),
        "asset_interest": Input(
            "asset", "asset_interest_id", elements="interests", parent_column="asset_id"
        ),
        "owner_address": Input(
            "land_owner", "address_id", elements="address_ids", parent_column="owner_id"
        ),
        **{
            name: Input(
                "setup_list",
                "setup_id",
                unique_ids=True,
                where={"list_name": name.upper()},
            )
            for name in _SETUP_LIST_SCHEMAS
        },
        "well_feed": Input("acctg_feed", where={"feed_name": "WELL"}),
        "owner_feed": Input("acctg_feed", where={"feed_name": "OWNER"}),
    },
)

# Normalized layout: one flat table per input, with child tables referencing their parent by foreign key.
SEPARATE_LAYOUT = Layout(
    schemas={
        **{table: SCHEMAS[table] for table in RECORD_TABLES},
        "provision": _PROVISION_SCHEMA,
        "bill_to": f"provision_id bigint, {_BILL_TO_SCHEMA}",
        "land_area": _UNIT_SCHEMA,
        "area_team": "area_id bigint, team_id bigint",
        "area_tract": f"area_id bigint, {_UNIT_TRACT_SCHEMA}",
        "asset": _WELL_SCHEMA,
        "asset_interest": f"asset_id bigint, {_WELL_INTEREST_SCHEMA}",
        "land_owner": _OWNER_SCHEMA,
        "owner_address": "owner_id bigint, address_id bigint",
        **{
            name: ", ".join(["setup_id bigint", *columns])
            for name, columns in _SETUP_LIST_SCHEMAS.items()
        },
        "well_feed": _WELL_FEED_SCHEMA,
        "owner_feed": "owner_number string, owner_name string",
    },
    inputs={
        name: Input(name, spec.id_column, spec.unique_ids)
        for name, spec in LAND_LAYOUT.inputs.items()
    },
)

Source = str | Staging
"""The input to every land job: a staging directory path or an existing `Staging` instance."""


def open_staging(spark: SparkSession, source: Source) -> Staging:
    """Open a directory of land tables as a `Staging`, or return ``source`` if it already is one."""
    return (
        source if isinstance(source, Staging) else Staging(spark, LAND_LAYOUT, source)
    )
