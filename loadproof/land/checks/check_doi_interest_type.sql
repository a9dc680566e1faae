WITH wrong(category, interest_type, advice) AS (
    VALUES ('ORRI', 'ORRI', 'COORRI'), ('NPRI', 'NPRI', 'NPRI'), ('MIN', 'MIN', 'COMIN'), ('PARTMIN', 'MIN', 'COMIN')
), statuses AS (
    SELECT upper(rtrim(tract_status_code, ' ')) AS code, upper(rtrim(tract_status_category_code, ' ')) AS category
    FROM ${setup_entries}
    WHERE list_name = 'TRACT_STATUS'
), judged(area, checklist, record_id, problem) AS (
    SELECT DISTINCT 'AgreementTractDOI', 'doi_interest_type', doi_id,
        format('{}-{}: Bad combination of tract status category and interest type ({} should be {})',
               agreement_id, coalesce(tract_number, ''), interest_type_code, advice)
    FROM tract_doi
    JOIN agreement_tract USING (agreement_tract_id)
    SEMI JOIN agreement USING (agreement_id)
    JOIN statuses ON code = upper(rtrim(tract_status_code, ' '))
    LEFT JOIN wrong ON wrong.category = statuses.category AND interest_type = upper(rtrim(interest_type_code, ' '))
    WHERE company_int = 1
)
FROM ${verdicts}
