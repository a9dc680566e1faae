WITH inputs(input_name, row_count) AS (
    SELECT 'agreement', count(*) FROM agreement
    UNION ALL SELECT 'agreement_tract', count(*) FROM agreement_tract
    UNION ALL SELECT 'tract_doi', count(*) FROM tract_doi
    UNION ALL SELECT 'provision', count(*) FROM provision
    UNION ALL SELECT 'payee', count(*) FROM payee
    UNION ALL SELECT 'land_area', count(*) FROM land_area
    UNION ALL SELECT 'asset', count(*) FROM asset
    UNION ALL SELECT 'asset_tract', count(*) FROM asset_tract
    UNION ALL SELECT 'cross_reference', count(*) FROM cross_reference
    UNION ALL SELECT 'land_owner', count(*) FROM land_owner
    UNION ALL SELECT 'bill_to', count(item) FROM (SELECT unnest(bill_tos) AS item FROM provision)
    UNION ALL SELECT 'area_team', count(item) FROM (SELECT unnest(team_ids) AS item FROM land_area)
    UNION ALL SELECT 'area_tract', count(item) FROM (SELECT unnest(tracts) AS item FROM land_area)
    UNION ALL SELECT 'asset_interest', count(item) FROM (SELECT unnest(interests) AS item FROM asset)
    UNION ALL SELECT 'owner_address', count(item) FROM (SELECT unnest(address_ids) AS item FROM land_owner)
    UNION ALL SELECT 'well_feed', count(*) FROM ${feed_entries} WHERE feed_name = 'WELL'
    UNION ALL SELECT 'owner_feed', count(*) FROM ${feed_entries} WHERE feed_name = 'OWNER'
    UNION ALL
    SELECT name, count(setup_id)
    FROM unnest(['company', 'code_combination', 'tract_status', 'geo_basin', 'formation', 'hierarchy', 'landgrid'])
        AS lists(name)
    LEFT JOIN ${setup_entries} ON list_name = upper(name)
    GROUP BY name
)
FROM inputs
