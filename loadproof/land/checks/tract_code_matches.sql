-- Each tract of a known agreement with its four codes, once per listed combination that they match.
WITH used AS (
    SELECT agreement_id,
        upper(rtrim(COLUMNS(['class_code', 'type_code', 'rights_type_code', 'tract_status_code']), ' '))
    FROM agreement_tract JOIN agreement USING (agreement_id)
), listed AS (
    SELECT setup_id,
        upper(rtrim(COLUMNS(['class_code', 'type_code', 'rights_type_code', 'tract_status_code']), ' '))
    FROM ${setup_entries}
    WHERE list_name = 'CODE_COMBINATION'
)
SELECT used.*, setup_id IS NOT NULL AS matched FROM used NATURAL LEFT JOIN listed
