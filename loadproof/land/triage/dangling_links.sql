WITH ends AS (
    SELECT cross_reference_id,
        unnest(['parent', 'child']) AS side,
        upper(rtrim(unnest([parent_type_code, child_type_code]), ' ')) AS kind,
        unnest([parent_id, child_id]) AS id,
        unnest([parent_tract_id, child_tract_id]) AS tract_id
    FROM cross_reference
), entities(kind, id) AS (
    SELECT 'AGR', agreement_id FROM agreement UNION ALL SELECT 'AST', asset_id FROM asset
), tracts(kind, id, tract_id) AS (
    SELECT 'AGR', agreement_id, agreement_tract_id FROM agreement_tract
    UNION ALL
    SELECT 'AST', asset_id, asset_tract_id FROM asset_tract
)
SELECT cross_reference_id, side,
    CASE
        WHEN coalesce(kind, '') NOT IN ('AGR', 'AST') THEN 'unknown_type'
        WHEN entities.id IS NULL THEN 'missing_entity'
        WHEN ends.tract_id != 0 AND tracts.tract_id IS NULL THEN 'missing_tract'
    END AS problem
FROM ends LEFT JOIN entities USING (kind, id) LEFT JOIN tracts USING (kind, id, tract_id)
WHERE problem IS NOT NULL
