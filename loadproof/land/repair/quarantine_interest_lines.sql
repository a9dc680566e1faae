WITH failures AS (
    SELECT record_id AS doi_id, checklist
    FROM (
        FROM ${check_doi_fields} UNION ALL FROM ${check_doi_company_code} UNION ALL FROM ${check_doi_interest_type}
    )
    WHERE status = 'FAIL'
)
SELECT doi_id, count(checklist) > 0 AS quarantined, string_agg(DISTINCT checklist, '; ' ORDER BY checklist) AS reasons
FROM tract_doi LEFT JOIN failures USING (doi_id)
GROUP BY doi_id
