-- The tracts listed in the units.
SELECT tract.* FROM (SELECT unnest(tracts) AS tract FROM land_area) WHERE tract IS NOT NULL
