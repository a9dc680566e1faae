-- The review report on the including statement's table `log`.
WITH failed AS (
    SELECT checklist, count(*) AS failed_count,
        list_aggr(list(record_id ORDER BY record_id NULLS FIRST)[:5], 'string_agg', '; ') AS example_ids
    FROM log
    WHERE status = 'FAIL'
    GROUP BY checklist
), remarks AS (
    SELECT checklist,
        list_aggr(list(text ORDER BY length(rtrim(text, ' ')) DESC, text)[:5], 'string_agg', chr(10)) AS digest
    FROM (SELECT DISTINCT checklist, coalesce(message, '') AS text FROM log)
    WHERE text != 'PASS'
    GROUP BY checklist
)
SELECT area, checklist, nullif(coalesce(digest, 'PASS'), '') AS message_digest,
    coalesce(failed_count, 0) AS failed_count, example_ids
FROM (SELECT DISTINCT area, checklist FROM log)
LEFT JOIN failed USING (checklist)
LEFT JOIN remarks USING (checklist)
ORDER BY area, checklist
