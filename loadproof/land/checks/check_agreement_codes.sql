SELECT 'Agreement' AS area, 'agreement_codes' AS checklist, agreement_id AS record_id,
    if(matched, 'PASS', 'FAIL') AS status,
    if(
        matched,
        NULL,
        'Invalid combination of AgreementClassCode, AgreementTypeCode, AgreementRightsTypeCode, and AgreementTractStatusCode'
    ) AS message
FROM ${tract_code_matches}
