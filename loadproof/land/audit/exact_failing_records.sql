-- The true counts that approx_failing_records estimates.
SELECT scope AS area,
    count(*) FILTER (status = 'FAIL') AS failed_rows,
    count(DISTINCT record) AS checked_records,
    count(DISTINCT record) FILTER (status = 'FAIL') AS failing_records
FROM (
    SELECT unnest([area, 'ALL']) AS scope, (area, record_id) AS record, status
    FROM ${logged_findings}
    WHERE record_id IS NOT NULL
)
GROUP BY scope
