WITH cells(table_name, cell) AS (
    SELECT 'agreement', to_json(agreement) FROM agreement
    UNION ALL SELECT 'agreement_tract', to_json(agreement_tract) FROM agreement_tract
    UNION ALL SELECT 'tract_doi', to_json(tract_doi) FROM tract_doi
    UNION ALL SELECT 'provision', to_json(provision) FROM provision
    UNION ALL SELECT 'payee', to_json(payee) FROM payee
    UNION ALL SELECT 'land_area', to_json(land_area) FROM land_area
    UNION ALL SELECT 'asset', to_json(asset) FROM asset
    UNION ALL SELECT 'asset_tract', to_json(asset_tract) FROM asset_tract
    UNION ALL SELECT 'cross_reference', to_json(cross_reference) FROM cross_reference
    UNION ALL SELECT 'land_owner', to_json(land_owner) FROM land_owner
)
SELECT table_name, column_name,
    count(cell) AS row_count,
    count(cell) - count(cell ->> column_name) AS null_count,
    count(*) FILTER (rtrim(cell ->> column_name, ' ') = '') AS blank_count
FROM information_schema.columns LEFT JOIN cells USING (table_name)
WHERE data_type NOT LIKE '%[]' AND table_name IN (
    'agreement', 'agreement_tract', 'tract_doi', 'provision', 'payee', 'land_area', 'asset', 'asset_tract',
    'cross_reference', 'land_owner'
)
GROUP BY table_name, column_name
