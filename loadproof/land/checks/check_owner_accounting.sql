WITH feed AS (
    FROM ${feed_entries} WHERE feed_name = 'OWNER'
), pairs AS (
    SELECT owner_id,
        upper(rtrim(held.owner_name, ' ')) = upper(rtrim(feed.owner_name, ' ')) AS same_name,
        list_aggr(list_where(
            ['Owner missing in ETL table; ', 'Owner missing in Owner table; ', 'Unequal OwnerName; '],
            [feed.owner_number IS NULL, held.owner_number IS NULL, same_name IS FALSE]
        ), 'string_agg', '') AS problem
    FROM land_owner held FULL JOIN feed ON feed.owner_number = upper(rtrim(held.owner_number, ' '))
)
SELECT DISTINCT 'Owner' AS area, 'owner_accounting' AS checklist, owner_id AS record_id,
    if(problem IS NULL, 'PASS', 'FAIL') AS status, if(same_name, 'PASS', problem) AS message
FROM pairs
WHERE EXISTS (FROM feed)
UNION ALL
SELECT 'Owner', 'owner_accounting', NULL, if(count(*) > 0, 'PASS', 'CHECK'),
    if(count(*) > 0, 'PASS', 'etl.Acctg_Owner_Data is empty; follow up with client')
FROM feed
