WITH lines AS (
    SELECT asset_id, unnest(interests) AS line FROM asset
), shares AS (
    SELECT asset_id,
        unnest(['wi', 'orri', 'ri', 'nri_oil', 'nri_gas', 'apo_wi', 'apo_nri']) AS measure,
        coalesce(unnest([wi_calc, orri_calc, ri_calc, nri_oil_calc, nri_gas_calc, apo_wi_calc, apo_nri_calc]), 0)
            AS header_value,
        coalesce(unnest([line.wi, line.orri, line.ri, line.nri_oil, line.nri_gas, line.apo_wi, line.apo_nri_oil]), 0)
            AS line_value
    FROM asset LEFT JOIN lines USING (asset_id)
)
SELECT asset_id, measure, header_value, sum(line_value)::DECIMAL(28, 8) AS line_total
FROM shares
GROUP BY ALL
HAVING line_total != header_value
