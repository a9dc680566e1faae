SELECT table_name, record_id, agreement_id
FROM ${agreement_members} JOIN ${agreement_readiness} USING (agreement_id)
WHERE ready
