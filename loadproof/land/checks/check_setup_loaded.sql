WITH lists(area, checklist, list_name, problem) AS (
    VALUES
        ('Company', 'company_loaded', 'COMPANY', 'Company table is not populated'),
        ('AreaGeoBasin', 'basin_loaded', 'GEO_BASIN', 'AreaGeoBasin table has no records'),
        ('AreaHierarchy', 'hierarchy_loaded', 'HIERARCHY', 'AreaHierarchy table is empty')
), judged AS (
    SELECT *, list_name IN (SELECT list_name FROM ${setup_entries}) AS loaded FROM lists
)
SELECT area, checklist, NULL::BIGINT AS record_id,
    if(loaded, 'PASS', 'FAIL') AS status, if(loaded, 'PASS', problem) AS message
FROM judged
UNION ALL
SELECT 'Document', 'document_review', NULL, 'CHECK', 'View in the UI'
