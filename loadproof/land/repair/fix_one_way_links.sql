SELECT cross_reference_id AS source_id,
    link.child_type_code AS parent_type_code, link.child_id AS parent_id, link.child_tract_id AS parent_tract_id,
    link.parent_type_code AS child_type_code, link.parent_id AS child_id, link.parent_tract_id AS child_tract_id
FROM ${one_way_links} link
WHERE complete
QUALIFY cross_reference_id = min(cross_reference_id) OVER (PARTITION BY parent_end, child_end)
