WITH entries AS ${setup_entries}, judged(area, checklist, record_id, problem) AS (
    SELECT 'AreaGeoBasin', 'basin_has_formation', basin.setup_id,
        if(formation.setup_id IS NULL, 'No associated record in AreaGeoBasinFormation', NULL)
    FROM entries basin
    LEFT JOIN entries formation ON formation.list_name = 'FORMATION' AND formation.geo_basin_id = basin.setup_id
    WHERE basin.list_name = 'GEO_BASIN'
    UNION ALL
    SELECT 'AreaHierarchy', 'hierarchy_basin', setup_id, if(geo_basin_id IS NULL, 'GeoBasin is missing', NULL)
    FROM entries
    WHERE list_name = 'HIERARCHY'
)
FROM ${verdicts}
