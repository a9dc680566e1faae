-- The findings that the audit logs.
FROM ${check_agreement_codes}
UNION ALL FROM ${check_agreement_name}
UNION ALL FROM ${check_agreement_terms}
UNION ALL FROM ${check_area_headers}
UNION ALL FROM ${check_area_tracts}
UNION ALL FROM ${check_asset_fields}
UNION ALL FROM ${check_asset_interests}
UNION ALL FROM ${check_asset_tract_duplicates}
UNION ALL FROM ${check_asset_tract_fields}
UNION ALL FROM ${check_asset_values}
UNION ALL FROM ${check_basins_and_hierarchies}
UNION ALL FROM ${check_cross_references}
UNION ALL FROM ${check_doi_company_code}
UNION ALL FROM ${check_doi_fields}
UNION ALL FROM ${check_doi_interest_type}
UNION ALL FROM ${check_owner_accounting}
UNION ALL FROM ${check_owners}
UNION ALL FROM ${check_payees}
UNION ALL FROM ${check_provision_fields}
UNION ALL FROM ${check_provision_has_payee}
UNION ALL FROM ${check_setup_loaded}
UNION ALL FROM ${check_tract_fields}
UNION ALL FROM ${check_tract_landgrid}
UNION ALL FROM ${check_tract_lessor_and_company}
UNION ALL FROM ${check_tract_net_vs_gross}
UNION ALL FROM ${check_tract_numbers}
UNION ALL FROM ${check_well_accounting}
