WITH current_wells AS (
    FROM ${feed_entries}
    WHERE feed_name = 'WELL'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY well_number
        ORDER BY extracted_at DESC, wi DESC, orri DESC, ri DESC, nri_oil DESC, nri_gas DESC, apo_wi DESC, apo_nri DESC
    )
), merged AS (
    SELECT asset_id,
        coalesce(wi, wi_calc) AS wi_calc,
        coalesce(orri, orri_calc) AS orri_calc,
        coalesce(ri, ri_calc) AS ri_calc,
        coalesce(nri_oil, nri_oil_calc) AS nri_oil_calc,
        coalesce(nri_gas, nri_gas_calc) AS nri_gas_calc,
        coalesce(apo_wi, apo_wi_calc) AS apo_wi_calc,
        coalesce(apo_nri, apo_nri_calc) AS apo_nri_calc
    FROM asset LEFT JOIN current_wells ON well_number = upper(rtrim(asset_number, ' '))
), differing AS (
    FROM merged EXCEPT SELECT asset_id, COLUMNS('_calc') FROM asset
)
SELECT *, asset_id IN (SELECT asset_id FROM differing) AS changed FROM merged
