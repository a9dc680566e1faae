WITH gaps(checklist, record_id, labels) AS (
    SELECT 'tract_acreage', agreement_tract_id, list_where(
        ['GrossAcres', 'GrossReportedAcres', 'FirstPartyNetAcresCalc', 'GroupNetAcresCalc',
         'CompanyNetAcresCalc', 'CompanyNRIACalc', 'ResponsibleNetAcresCalc', 'NetMineralAcresCalc'],
        [acres IS NULL FOR acres IN [
            gross_acres, gross_reported_acres, first_party_net_acres_calc, group_net_acres_calc,
            company_net_acres_calc, company_nria_calc, responsible_net_acres_calc, net_mineral_acres_calc]]
    )
    FROM agreement_tract
    UNION ALL
    SELECT 'tract_formations', agreement_tract_id, list_where(
        ['FormationsFromCalc', 'FormationsToCalc', 'FormationsCalc'],
        [formation_from_calc IS NULL, formation_to_calc IS NULL, formations_calc IS NULL]
    )
    FROM agreement_tract
), judged(area, checklist, record_id, problem) AS (
    SELECT 'AgreementTract', checklist, record_id,
        list_aggr(labels, 'string_agg', ' is missing; ') || ' is missing; '
    FROM gaps
    UNION ALL
    SELECT 'AgreementTract', 'tract_area', agreement_tract_id,
        if(area_id IS NULL, 'AgreementTract is not tied to an Area (AreaID is missing)', NULL)
    FROM agreement_tract
)
FROM ${verdicts}
