WITH ends AS (
    SELECT upper(rtrim(unnest([parent_type_code, child_type_code]), ' ')) AS kind,
        unnest([parent_tract_id, child_tract_id]) AS tract_id
    FROM cross_reference
)
SELECT asset_tract_id, kept_id, count(tract_id) AS link_ends_moved
FROM (SELECT unnest(ids) AS asset_tract_id, lowest_id AS kept_id FROM ${well_tract_groups})
LEFT JOIN ends ON kind = 'AST' AND tract_id = asset_tract_id
WHERE asset_tract_id != kept_id
GROUP BY ALL
