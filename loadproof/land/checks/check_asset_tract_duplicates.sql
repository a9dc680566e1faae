WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'AssetTract', 'asset_tract_duplicates', lowest_id,
        if(len(ids) > 1, 'Duplicate records found in AssetTract', NULL)
    FROM ${well_tract_groups}
)
FROM ${verdicts}
