WITH children(table_name, column_name, record_id, parent_id) AS (
    SELECT 'agreement_tract', 'agreement_id', agreement_tract_id, agreement_id FROM agreement_tract
    UNION ALL SELECT 'provision', 'agreement_id', provision_id, agreement_id FROM provision
    UNION ALL SELECT 'agreement_tract', 'area_id', agreement_tract_id, area_id FROM agreement_tract
    UNION ALL SELECT 'asset', 'area_id', asset_id, area_id FROM asset
    UNION ALL SELECT 'tract_doi', 'agreement_tract_id', doi_id, agreement_tract_id FROM tract_doi
    UNION ALL SELECT 'payee', 'provision_id', payee_id, provision_id FROM payee
    UNION ALL SELECT 'asset_tract', 'asset_id', asset_tract_id, asset_id FROM asset_tract
), parents(column_name, parent_id) AS (
    SELECT 'agreement_id', agreement_id FROM agreement
    UNION ALL SELECT 'area_id', area_id FROM land_area
    UNION ALL SELECT 'agreement_tract_id', agreement_tract_id FROM agreement_tract
    UNION ALL SELECT 'provision_id', provision_id FROM provision
    UNION ALL SELECT 'asset_id', asset_id FROM asset
)
SELECT *, if(parent_id IS NULL, 'unset', 'absent') AS reason
FROM children ANTI JOIN parents USING (column_name, parent_id)
