WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'Area', 'area_has_team', area_id, if(team IS NULL, 'Areas are missing from AreaTeam', NULL)
    FROM land_area
    LEFT JOIN (FROM (SELECT area_id, unnest(team_ids) AS team FROM land_area) WHERE team IS NOT NULL) USING (area_id)
    UNION ALL
    SELECT 'Area', 'area_hierarchy', area_id, if(hierarchy_id IS NULL, 'AreaHierarchyID is missing', NULL)
    FROM land_area
    UNION ALL
    SELECT 'Area', 'area_fields', area_id, list_aggr(list_where(
        ['AreaName is NULL; ', 'AreaLegal is NULL; ', 'AreaDescription is missing; '],
        [area_name IS NULL, area_legal IS NULL, area_description IS NULL]
    ), 'string_agg', '')
    FROM land_area
)
FROM ${verdicts}
