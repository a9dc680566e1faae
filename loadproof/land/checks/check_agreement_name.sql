WITH outcomes(is_contract, named, status, message) AS (
    VALUES
        (true, true, 'PASS', 'PASS'),
        (true, false, 'FAIL', 'AgreementName is not populated for CON AgreementClassCode'),
        (false, true, 'FAIL', 'AgreementName is populated for non-CON AgreementClassCode'),
        (false, false, 'PASS', 'PASS')
)
SELECT 'Agreement' AS area, 'agreement_name' AS checklist, agreement_id AS record_id,
    coalesce(status, 'FAIL') AS status, coalesce(message, 'PASS') AS message
FROM agreement
LEFT JOIN outcomes
    ON is_contract = (upper(rtrim(class_code, ' ')) = 'CON') AND named = (agreement_name IS NOT NULL)
