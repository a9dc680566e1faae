WITH pairs AS (
    SELECT owner_id, coalesce(upper(rtrim(held.owner_number, ' ')), sent.owner_number) AS number,
        held.owner_name AS held_name, sent.owner_name AS sent_name,
        CASE
            WHEN owner_id IS NULL THEN 'inserted'
            WHEN sent_name IS NULL OR upper(rtrim(sent_name, ' ')) = upper(rtrim(held_name, ' ')) THEN 'kept'
            ELSE 'updated'
        END AS outcome
    FROM land_owner held FULL JOIN ${current_owners} sent ON sent.owner_number = upper(rtrim(held.owner_number, ' '))
)
SELECT owner_id AS old_owner_id, number AS owner_number,
    if(outcome = 'kept', held_name, sent_name) AS owner_name, outcome
FROM pairs
