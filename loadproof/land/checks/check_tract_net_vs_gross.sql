WITH acres AS (
    SELECT agreement_tract_id, coalesce(COLUMNS('_acres'), 0) FROM agreement_tract
), judged(area, checklist, record_id, problem) AS (
    SELECT 'AgreementTract', 'tract_net_vs_gross', agreement_tract_id, list_where(
        ['NetMineralAcresCalc is greater than GrossAcres',
         'FirstPartyNetAcresCalc is greater than GrossAcres',
         'CompanyNetAcresCalc is greater than NetMineralAcresCalc'],
        [net_mineral_acres_calc > gross_acres,
         first_party_net_acres_calc > gross_acres,
         company_net_acres_calc > net_mineral_acres_calc]
    )[1]
    FROM acres
)
FROM ${verdicts}
