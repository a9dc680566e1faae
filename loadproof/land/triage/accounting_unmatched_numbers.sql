WITH staged(feed_name, record_number, record_id) AS (
    SELECT 'WELL', upper(rtrim(asset_number, ' ')), asset_id FROM asset
    UNION ALL
    SELECT 'OWNER', upper(rtrim(owner_number, ' ')), owner_id FROM land_owner
), sent(feed_name, record_number, record_id) AS (
    SELECT feed_name, CASE feed_name WHEN 'WELL' THEN well_number WHEN 'OWNER' THEN owner_number END, NULL
    FROM ${feed_entries}
)
SELECT feed_name, record_number, found_in, count(*) AS row_count, min(record_id) AS first_record_id
FROM (
    SELECT *, 'staging' AS found_in FROM staged ANTI JOIN sent USING (feed_name, record_number)
    UNION ALL
    SELECT *, 'feed' FROM sent ANTI JOIN staged USING (feed_name, record_number)
)
WHERE record_number IS NOT NULL
GROUP BY ALL
