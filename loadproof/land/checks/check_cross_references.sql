SELECT 'CrossReference' AS area, 'xref_both_ways' AS checklist, cross_reference_id AS record_id, 'FAIL' AS status,
    format(
        unnest(['Entity ({}, {}, {}) appears only as parent and not as child',
                'Entity ({}, {}, {}) appears only as Child and not as Parent']),
        coalesce(unnest([parent_type_code, child_type_code]), ''),
        coalesce(unnest([parent_id, child_id])::VARCHAR, ''),
        coalesce(unnest([parent_tract_id, child_tract_id])::VARCHAR, 'NULL')
    ) AS message
FROM ${one_way_links}
