SELECT doi_id, interest_type_code AS old_type_code,
    'CO' || nullif(upper(rtrim(interest_type_code, ' ')), 'NPRI') AS new_type_code,
    if(new_type_code IS NULL, 'manual', 'recoded') AS outcome
FROM tract_doi
WHERE doi_id IN (SELECT record_id FROM ${check_doi_interest_type} WHERE status = 'FAIL')
