-- Each agreement tract with the number of land grid rows that it matches.
WITH places AS (
    SELECT *,
        [coalesce(twp, 0), coalesce(rng, 0)] AS numbers,
        [upper(rtrim(coalesce(part, 'NULL'), ' '))
            FOR part IN [state_abbr, county, twp_dir, sec, survey, abstract, block, parcel_id]] AS texts
    FROM (FROM agreement_tract UNION ALL BY NAME FROM ${setup_entries} WHERE list_name = 'LANDGRID')
)
SELECT agreement_tract_id, state_abbr, county, gross_acres,
    count(setup_id) OVER (PARTITION BY numbers, texts) AS matches
FROM places
QUALIFY agreement_tract_id IS NOT NULL
