WITH tracts(area, checklist, record_id, tract_number) AS (
    SELECT 'AgreementTract', 'agreement_tract_number', agreement_tract_id, tract_number FROM agreement_tract
    UNION ALL
    SELECT 'AssetTract', 'asset_tract_number', asset_tract_id, tract_number FROM asset_tract
    UNION ALL
    SELECT 'AreaTract', 'area_tract_number', area_tract_id, tract_number FROM ${unit_tracts}
), judged(area, checklist, record_id, problem) AS (
    SELECT DISTINCT area, checklist, record_id,
        if(NOT regexp_full_match(tract_number, '[0-9]{4} *'),
           area || 'Number is not exactly four digits or contains non-numeric characters', NULL)
    FROM tracts
)
FROM ${verdicts}
