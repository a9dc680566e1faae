SELECT upper(rtrim(state_abbr, ' ')) AS state_abbr, upper(rtrim(county, ' ')) AS county,
    count(*) AS tract_count,
    count(*) FILTER (matches = 0) AS unmatched_count,
    coalesce(sum(gross_acres) FILTER (matches = 0), 0)::DECIMAL(28, 8) AS unmatched_acres,
    unmatched_count / tract_count AS unmatched_share
FROM ${tract_grid_matches}
GROUP BY 1, 2
