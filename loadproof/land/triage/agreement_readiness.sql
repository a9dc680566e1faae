WITH failing AS (
    SELECT DISTINCT area, record_id, true AS fails FROM ${all_findings} WHERE status = 'FAIL'
)
SELECT agreement_id,
    count(fails) FILTER (table_name = 'agreement') > 0 AS agreement_fails,
    count(fails) FILTER (table_name = 'agreement_tract') AS failing_tracts,
    count(fails) FILTER (table_name = 'tract_doi') AS failing_lines,
    count(fails) FILTER (table_name = 'provision') AS failing_provisions,
    count(fails) FILTER (table_name = 'payee') AS failing_payees,
    count(fails) = 0 AS ready
FROM ${agreement_members} LEFT JOIN failing USING (area, record_id)
GROUP BY agreement_id
