SELECT area, checklist, status,
    count(*) AS row_count, min(record_id) AS lowest_record_id, max(record_id) AS highest_record_id
FROM ${logged_findings}
GROUP BY ALL
