WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'AgreementPayee', 'payee_owner', payee_id,
        if(upper(rtrim(owner_number, ' ')) IN (SELECT upper(rtrim(owner_number, ' ')) FROM land_owner),
           NULL, 'OwnerNumber does not match any OwnerNumber in the Owner table')
    FROM payee
    UNION ALL
    SELECT 'AgreementPayee', 'payee_method', payee_id,
        if(payment_method_code IS NULL, 'PaymentMethodCode is missing', NULL)
    FROM payee
)
FROM ${verdicts}
