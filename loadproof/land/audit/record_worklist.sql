SELECT area, record_id,
    if(bool_or(status = 'FAIL'), 'FAIL', 'CHECK') AS worst_status,
    count(DISTINCT checklist) FILTER (status = 'FAIL') AS failed_checks,
    string_agg(DISTINCT checklist, '; ' ORDER BY checklist) AS checklists
FROM ${all_findings}
WHERE status != 'PASS' AND record_id IS NOT NULL
GROUP BY ALL
