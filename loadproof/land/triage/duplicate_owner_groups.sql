WITH RECURSIVE marks AS (
    SELECT owner_id, unnest([1, 2]) AS kind, nullif(upper(rtrim(unnest([owner_number, owner_name]), ' ')), '') AS mark
    FROM land_owner
), ties AS (
    SELECT one.owner_id, other.owner_id AS other_id
    FROM marks one JOIN marks other USING (kind, mark)
    WHERE one.owner_id != other.owner_id
), reach(owner_id, member_id) AS (
    SELECT owner_id, owner_id FROM ties
    UNION
    SELECT reach.owner_id, other_id FROM reach JOIN ties ON ties.owner_id = member_id
)
SELECT owner_id, min(member_id) AS group_id, count(*) AS group_size FROM reach GROUP BY owner_id
