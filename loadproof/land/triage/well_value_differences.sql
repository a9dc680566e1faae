WITH pairs AS (
    SELECT asset_id,
        unnest(['wi', 'orri', 'ri', 'nri_oil', 'nri_gas', 'apo_wi', 'apo_nri']) AS measure,
        coalesce(unnest([wi, orri, ri, nri_oil, nri_gas, apo_wi, apo_nri]), 0) AS feed_value,
        coalesce(unnest([wi_calc, orri_calc, ri_calc, nri_oil_calc, nri_gas_calc, apo_wi_calc, apo_nri_calc]), 0)
            AS asset_value
    FROM asset JOIN ${feed_entries} ON feed_name = 'WELL' AND well_number = upper(rtrim(asset_number, ' '))
)
SELECT DISTINCT *, (feed_value::DECIMAL(19, 8) - asset_value)::DECIMAL(19, 8) AS difference
FROM pairs
WHERE feed_value != asset_value
