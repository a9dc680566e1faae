WITH judged AS (
    SELECT 'AgreementTractDOI' AS area, doi_id AS record_id,
        unnest(['doi_billing', 'doi_conveyed', 'doi_owner_number']) AS checklist,
        unnest([
            if(billing_decimal IS NULL, 'BillingDecimal not populated', NULL),
            if(conveyed_decimal IS NULL, 'ConveyedDecimal not populated', NULL),
            if(owner_number IS NULL AND upper(rtrim(owner_name, ' ')) NOT IN ('ROYALTY RATE', 'OVERRIDE BURDEN'),
               'OwnerNumber not populated', NULL)
        ]) AS problem
    FROM tract_doi
)
FROM ${verdicts}
