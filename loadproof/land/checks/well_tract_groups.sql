-- The ids of each group of well tracts that describe the same land of the same well.
SELECT min(asset_tract_id) AS lowest_id, list(asset_tract_id) AS ids
FROM asset_tract
GROUP BY
    [coalesce(asset_id, -1), coalesce(twp, 0), coalesce(rng, 0)],
    [upper(rtrim(coalesce(part, ''), ' ')) FOR part IN [
        state_abbr, county, twp_dir, rng_dir, sec, block, abstract, survey, quartering, asset_tract_legal, lot]]
