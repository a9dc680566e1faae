WITH findings AS (
    SELECT *,
        checklist IN ('provision_bill_to', 'provision_jib')
            OR checklist = 'payee_owner' AND record_id IN (SELECT payee_id FROM payee WHERE owner_number IS NULL)
            AS allowed
    FROM (
        FROM ${check_provision_fields}
        UNION ALL FROM ${check_provision_has_payee}
        UNION ALL FROM ${check_payees}
        UNION ALL FROM ${provision_side_findings}
    )
)
SELECT area, checklist,
    count(*) FILTER (status = 'PASS') AS passed_count,
    count(*) FILTER (status = 'FAIL' AND allowed) AS waived_count,
    count(*) FILTER (status = 'FAIL' AND NOT allowed) AS failed_count
FROM findings
GROUP BY ALL
