WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'AgreementProvision', 'provision_has_payee', provision_id,
        if(payee_id IS NULL, 'No associated record in AgreementPayee for payment provision', NULL)
    FROM ${payment_provisions} LEFT JOIN payee USING (provision_id)
)
FROM ${verdicts}
