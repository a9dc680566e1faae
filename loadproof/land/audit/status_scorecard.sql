SELECT scope AS area,
    count(*) FILTER (status = 'PASS') AS pass_count,
    count(*) FILTER (status = 'FAIL') AS fail_count,
    count(*) FILTER (status = 'CHECK') AS check_count,
    count(DISTINCT checklist) AS checklists,
    count(DISTINCT checklist) FILTER (status != 'PASS') AS open_checklists,
    bool_or(status = 'FAIL') AS blocked
FROM (SELECT unnest([area, 'ALL']) AS scope, checklist, status FROM ${logged_findings})
GROUP BY scope
