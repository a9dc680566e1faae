-- The entities that cross references join, in both directions.
WITH ends AS (
    SELECT {kind: upper(rtrim(parent_type_code, ' ')), id: parent_id} AS parent,
        {kind: upper(rtrim(child_type_code, ' ')), id: child_id} AS child
    FROM cross_reference
    WHERE parent_type_code || parent_id || child_type_code || child_id IS NOT NULL
)
SELECT parent AS here, child AS there FROM ends UNION SELECT child, parent FROM ends
