WITH counts AS (
    SELECT agreement_tract_id,
        count(*) FILTER (upper(rtrim(interest_type_code, ' ')) = 'LESSOR') AS lessors,
        count(*) FILTER (company_int = 1) AS companies
    FROM agreement_tract LEFT JOIN tract_doi USING (agreement_tract_id)
    GROUP BY ALL
), judged(area, checklist, record_id, problem) AS (
    SELECT 'AgreementTract', 'tract_lessor_and_company', agreement_tract_id,
        if(lessors = 0, 'No LESSOR entry for this AgreementTract',
           if(companies = 0, 'No CompanyInt entry for this AgreementTract', NULL)),
        unnest(range(greatest(lessors, 1) * greatest(companies, 1)))
    FROM counts
)
FROM ${verdicts}
