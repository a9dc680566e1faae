WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'Owner', unnest(['owner_number', 'owner_has_address']), owner_id,
        unnest([
            if(owner_number IS NULL, 'OwnerNumber is missing', NULL),
            if(list_count(address_ids) > 0, NULL, 'Owner has no associated address in OwnerAddress')
        ])
    FROM land_owner
)
FROM ${verdicts}
