WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'Asset', unnest(['asset_api_number', 'asset_interest_cap']), asset_id,
        unnest([
            if(NOT regexp_full_match(api_number, '[0-9]{14} *'), 'Incorrect APINumber formatting', NULL),
            if(list_sum([wi_calc, orri_calc, ri_calc, nri_oil_calc, nri_gas_calc]) > 100,
               'Sum of interest values exceeds 100%', NULL)
        ])
    FROM asset
)
FROM ${verdicts}
