WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'AgreementTract', 'tract_landgrid', agreement_tract_id,
        if(matches = 0, 'Map references are inconsistent with the legal matrix', NULL),
        unnest(range(greatest(matches, 1)))
    FROM ${tract_grid_matches}
)
FROM ${verdicts}
