WITH records(table_name, record_id, kept_id) AS (
    SELECT 'tract_doi', doi_id, min(doi_id) OVER (
        PARTITION BY agreement_tract_id, company_int, interest_decimal, billing_decimal, conveyed_decimal,
            [upper(rtrim(text, ' ')) FOR text IN [interest_type_code, owner_number, owner_name]]
    )
    FROM tract_doi
    UNION ALL
    SELECT 'payee', payee_id, min(payee_id) OVER (
        PARTITION BY provision_id, payee_amount, upper(rtrim(owner_number, ' ')), upper(rtrim(payment_method_code, ' '))
    )
    FROM payee
    UNION ALL
    SELECT 'cross_reference', cross_reference_id, min(cross_reference_id) OVER (
        PARTITION BY upper(rtrim(parent_type_code, ' ')), parent_id, coalesce(parent_tract_id, 0),
            upper(rtrim(child_type_code, ' ')), child_id, coalesce(child_tract_id, 0)
    )
    FROM cross_reference
)
FROM records WHERE record_id != kept_id
