WITH judged(area, checklist, record_id, problem) AS (
    SELECT 'AgreementProvision', 'provision_payee_total', provision_id,
        if(sum(payee_amount) != provision_amount, 'Sum of PayeeAmount does not equal ProvisionAmount', NULL)
    FROM provision JOIN payee USING (provision_id)
    GROUP BY provision_id, provision_amount
    UNION ALL
    SELECT 'AgreementProvision', unnest(['provision_paid_by', 'provision_bill_to', 'provision_jib']), provision_id,
        unnest([
            if(paid_by_code IS NULL, 'AgreementPaidByCode is missing', NULL),
            if(list_count([entry.bill_to_id FOR entry IN bill_tos]) > 0,
               NULL, 'No associated record in AgreementProvisionBillTo'),
            if(jib_category_code IS NULL, 'AgreementJIBCategoryCode is missing', NULL)
        ])
    FROM provision
)
FROM ${verdicts}
