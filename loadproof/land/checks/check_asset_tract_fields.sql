WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'AssetTract', 'asset_tract_fields', asset_tract_id, list_aggr(list_where(
        ['StateAbbr', 'County', 'AssetTractLegal', 'AllocationFactor'],
        [state_abbr IS NULL, county IS NULL, asset_tract_legal IS NULL, allocation_factor IS NULL]
    ), 'string_agg', ' is missing; ') || ' is missing; '
    FROM asset_tract
)
FROM ${verdicts}
