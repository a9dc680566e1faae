WITH RECURSIVE links AS MATERIALIZED ${entity_links}, reach(entity, origin) AS (
    SELECT here, here FROM links
    UNION
    SELECT there, origin FROM reach JOIN links ON here = entity WHERE origin < there
), members AS (
    SELECT entity, min(origin) AS lowest FROM reach GROUP BY entity
)
SELECT entity.kind AS entity_type, entity.id AS entity_id, lowest.kind AS group_type, lowest.id AS group_id,
    count(*) OVER (PARTITION BY lowest) AS group_size
FROM members
