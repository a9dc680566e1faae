WITH payments AS ${payment_provisions}, judged(area, checklist, record_id, problem) AS (
    SELECT 'AgreementProvision', 'provision_yes_no', provision_id,
        if(yes_no IS NULL, 'YesNo field is not populated', NULL)
    FROM provision
    UNION ALL
    SELECT 'AgreementProvision', 'provision_amount', provision_id,
        if(provision_amount IS NULL,
           'AgreementProvisionTypeCode has no ProvisionAmount populated for a payment', NULL)
    FROM payments
    UNION ALL
    SELECT 'AgreementProvision', 'provision_schedule', provision_id, list_aggr(list_where(
        ['FirstCallDate', 'LastCallDate', 'Frequency', 'FrequencyUnit'],
        [first_call_date IS NULL, last_call_date IS NULL, frequency IS NULL, frequency_unit IS NULL]
    ), 'string_agg', ' is missing; ') || ' is missing; '
    FROM payments
)
FROM ${verdicts}
