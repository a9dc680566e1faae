WITH failing AS (
    SELECT DISTINCT area, record_id, true AS fails FROM ${logged_findings} WHERE status = 'FAIL'
), records(area, record_id, unit_id, acres) AS (
    SELECT 'AgreementTract', agreement_tract_id, area_id, company_net_acres_calc FROM agreement_tract
    UNION ALL
    SELECT 'Asset', asset_id, area_id, NULL FROM asset
)
SELECT area_id, hierarchy_id, geo_basin_id,
    count(*) FILTER (area = 'AgreementTract') AS tract_count,
    count(fails) FILTER (area = 'AgreementTract') AS failing_tracts,
    coalesce(sum(acres) FILTER (fails), 0)::DECIMAL(28, 8) AS failing_net_acres,
    count(*) FILTER (area = 'Asset') AS well_count,
    count(fails) FILTER (area = 'Asset') AS failing_wells
FROM records
LEFT JOIN failing USING (area, record_id)
FULL JOIN land_area ON area_id = unit_id
LEFT JOIN ${setup_entries} ON list_name = 'HIERARCHY' AND setup_id = hierarchy_id
GROUP BY ALL
