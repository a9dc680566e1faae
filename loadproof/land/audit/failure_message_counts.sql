SELECT checklist, status, message, count(*) AS row_count, min(record_id) AS first_record_id,
    row_number() OVER (PARTITION BY checklist ORDER BY count(*) DESC, message, status) AS message_rank
FROM ${logged_findings}
WHERE status != 'PASS'
GROUP BY checklist, status, message
