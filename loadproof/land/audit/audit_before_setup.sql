WITH setup_list AS (FROM setup_list LIMIT 0)
SELECT area, checklist, status, message, count(*) AS row_count, min(record_id) AS first_record_id
FROM (
    FROM ${check_setup_loaded}
    UNION ALL FROM ${check_basins_and_hierarchies}
    UNION ALL FROM ${check_agreement_codes}
    UNION ALL FROM ${check_tract_landgrid}
    UNION ALL FROM ${check_doi_interest_type}
    UNION ALL FROM ${check_doi_company_code}
)
GROUP BY ALL
