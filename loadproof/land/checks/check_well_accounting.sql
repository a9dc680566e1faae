WITH feed AS (
    SELECT well_number, [wi, orri, ri, nri_oil, nri_gas, apo_wi, apo_nri] AS sent
    FROM ${feed_entries}
    WHERE feed_name = 'WELL'
), wells AS (
    SELECT asset_id, upper(rtrim(asset_number, ' ')) AS asset_number,
        [wi_calc, orri_calc, ri_calc, nri_oil_calc, nri_gas_calc, apo_wi_calc, apo_nri_calc] AS held
    FROM asset
), judged(area, checklist, record_id, problem) AS (
    SELECT DISTINCT 'Asset', 'well_accounting', asset_id, list_aggr(list_where(
        ['Well number missing in ETL table; ', 'Asset number missing in Asset table; ']
            || ['Unequal ' || name || '; ' FOR name IN ['WI', 'ORRI', 'RI', 'NRIOIL', 'NRIGas', 'APO_WI', 'APO_NRI']],
        [well_number IS NULL, asset_number IS NULL]
            || [coalesce(sent[i], 0) != coalesce(held[i], 0) FOR i IN generate_series(1, 7)]
    ), 'string_agg', '')
    FROM wells FULL JOIN feed ON asset_number = well_number
)
FROM ${verdicts}
UNION ALL
SELECT 'AssetInterest', 'well_accounting', NULL, if(count(*) > 0, 'PASS', 'CHECK'),
    if(count(*) > 0, NULL, 'etl.Acctg_WELL_Data is empty; follow up with client')
FROM feed
