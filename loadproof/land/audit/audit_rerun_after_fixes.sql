WITH first_run AS ${logged_findings}, second_run AS (
    WITH tract_doi AS (
        SELECT * REPLACE (
            coalesce(billing_decimal, interest_decimal) AS billing_decimal,
            coalesce(conveyed_decimal, 1) AS conveyed_decimal
        )
        FROM tract_doi
    ), land_area AS (
        SELECT * REPLACE (
            [struct_update(tract, allocation_factor := coalesce(tract.allocation_factor, 100))
                FOR tract IN tracts IF tract IS NOT NULL] AS tracts
        )
        FROM land_area
    )
    FROM ${logged_findings}
), records AS (
    SELECT area, checklist, record_id,
        count(*) FILTER (status = 'FAIL' AND run = 1) AS earlier,
        count(*) FILTER (status = 'FAIL' AND run = 2) AS later
    FROM (SELECT *, 1 AS run FROM first_run UNION ALL SELECT *, 2 FROM second_run)
    GROUP BY ALL
)
SELECT area, checklist, sum(earlier)::BIGINT AS failed_before, sum(later)::BIGINT AS failed_after,
    count(record_id) FILTER (earlier > 0 AND later = 0) AS cleared_records
FROM records
GROUP BY ALL
