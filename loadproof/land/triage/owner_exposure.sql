WITH failing AS (
    SELECT record_id FROM (FROM ${check_doi_fields} UNION ALL FROM ${check_doi_company_code}) WHERE status = 'FAIL'
), uses AS (
    SELECT * REPLACE (upper(rtrim(owner_number, ' ')) AS owner_number), doi_id IN (FROM failing) AS fails
    FROM (FROM tract_doi UNION ALL BY NAME FROM payee)
)
SELECT owner_number,
    count(doi_id) AS interest_lines,
    count(DISTINCT agreement_tract_id) AS tracts,
    count(*) FILTER (fails) AS failing_lines,
    count(payee_id) AS payees,
    coalesce(sum(payee_amount), 0)::DECIMAL(28, 2) AS payee_total,
    EXISTS (FROM land_owner held WHERE upper(rtrim(held.owner_number, ' ')) = uses.owner_number) AS loaded
FROM uses
WHERE owner_number IS NOT NULL
GROUP BY owner_number
