-- Every record that belongs to an existing agreement, the agreement itself included.
SELECT * FROM (
    SELECT 'agreement' AS table_name, 'Agreement' AS area, agreement_id AS record_id, agreement_id FROM agreement
    UNION ALL
    SELECT 'agreement_tract', 'AgreementTract', agreement_tract_id, agreement_id FROM agreement_tract
    UNION ALL
    SELECT 'tract_doi', 'AgreementTractDOI', doi_id, agreement_id
    FROM tract_doi JOIN agreement_tract USING (agreement_tract_id)
    UNION ALL
    SELECT 'provision', 'AgreementProvision', provision_id, agreement_id FROM provision
    UNION ALL
    SELECT 'payee', 'AgreementPayee', payee_id, agreement_id FROM payee JOIN provision USING (provision_id)
)
SEMI JOIN agreement USING (agreement_id)
