WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'AgreementTractDOI', 'doi_company_code', doi_id,
        if(setup_id IS NULL, 'OwnerName does not match any CompanyCode in the Company table', NULL)
    FROM tract_doi
    LEFT JOIN ${setup_entries}
        ON list_name = 'COMPANY' AND upper(rtrim(company_code, ' ')) = upper(rtrim(owner_name, ' '))
    WHERE company_int = 1
)
FROM ${verdicts}
