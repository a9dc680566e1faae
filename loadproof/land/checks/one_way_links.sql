-- The cross references without a reverse, each with its two ends in the form in which they compare.
WITH links AS (
    SELECT *,
        (upper(rtrim(parent_type_code, ' ')), parent_id, coalesce(parent_tract_id, 0)) AS parent_end,
        (upper(rtrim(child_type_code, ' ')), child_id, coalesce(child_tract_id, 0)) AS child_end,
        parent_type_code || parent_id || child_type_code || child_id IS NOT NULL AS complete
    FROM cross_reference
)
SELECT *
FROM links link
WHERE NOT complete OR NOT EXISTS (
    FROM links back WHERE back.parent_end = link.child_end AND back.child_end = link.parent_end
)
