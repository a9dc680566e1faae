SELECT 'well_has_tract' AS rule_name, asset_id AS record_id FROM asset ANTI JOIN asset_tract USING (asset_id)
UNION ALL
SELECT 'payee_owner_active', payee_id
FROM payee JOIN land_owner ON upper(rtrim(payee.owner_number, ' ')) = upper(rtrim(land_owner.owner_number, ' '))
GROUP BY payee_id
HAVING count(*) FILTER (active_flag = 1) = 0
UNION ALL
SELECT DISTINCT 'bill_to_has_number', provision_id
FROM (SELECT provision_id, unnest(bill_tos) AS entry FROM provision)
WHERE entry IS NOT NULL AND entry.bill_to_number IS NULL
UNION ALL
SELECT 'producing_tract_has_gwi', agreement_tract_id
FROM agreement_tract
ANTI JOIN (FROM tract_doi WHERE company_int = 1 AND upper(rtrim(interest_type_code, ' ')) = 'GWI')
    USING (agreement_tract_id)
WHERE upper(rtrim(tract_status_code, ' ')) IN (
    SELECT upper(rtrim(tract_status_code, ' '))
    FROM ${setup_entries}
    WHERE list_name = 'TRACT_STATUS' AND upper(rtrim(tract_status_category_code, ' ')) = 'PR'
)
