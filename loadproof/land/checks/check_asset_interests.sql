WITH lines AS (
    SELECT asset_id, line.* FROM (SELECT asset_id, unnest(interests) AS line FROM asset) WHERE line IS NOT NULL
), alike AS (
    SELECT * EXCLUDE (asset_interest_id), min(asset_interest_id) AS lowest_id, count(*) AS copies
    FROM lines
    GROUP BY ALL
), judged(area, checklist, record_id, problem) AS (
    SELECT 'AssetInterest', 'interest_fields', asset_interest_id, list_aggr(list_where(
        ['WI is missing; ', 'ORRI is missing; ', 'RI is NULL; ', 'NRIOIL is missing; ', 'NRIGAS is missing; '],
        [share IS NULL FOR share IN [wi, orri, ri, nri_oil, nri_gas]]
    ), 'string_agg', '')
    FROM lines
    UNION ALL
    SELECT 'AssetInterest', 'interest_duplicates', lowest_id,
        if(copies > 1, 'Duplicate interest records found in AssetInteres', NULL)
    FROM alike
)
FROM ${verdicts}
