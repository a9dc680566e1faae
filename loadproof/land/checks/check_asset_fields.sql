WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'Asset', 'asset_fields', asset_id, list_aggr(list_where(
        ['AssetName', 'AssetClassCode', 'AssetTypeCode', 'AssetStatusCode', 'AreaID'],
        [asset_name IS NULL, asset_class_code IS NULL, asset_type_code IS NULL, asset_status_code IS NULL,
         area_id IS NULL]
    ), 'string_agg', ' is missing; ') || ' is missing; '
    FROM asset
    UNION ALL
    SELECT 'Asset', 'asset_area', asset_id,
        if(area_id IN (SELECT area_id FROM land_area), NULL, 'Indexed Area is missing')
    FROM asset
)
FROM ${verdicts}
