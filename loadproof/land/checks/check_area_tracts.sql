WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'Area', 'area_tracts', area_id, if(list_count(tracts) > 0, NULL, 'No associated record in AreaTract')
    FROM land_area
    UNION
    SELECT 'AreaTract', 'area_tracts', area_tract_id, list_aggr(list_where(
        ['StateAbbr', 'County', 'TractLegal', 'AllocationFactor'],
        [state_abbr IS NULL, county IS NULL, tract_legal IS NULL, allocation_factor IS NULL]
    ), 'string_agg', ' is missing; ') || ' is missing; '
    FROM ${unit_tracts}
)
FROM ${verdicts}
