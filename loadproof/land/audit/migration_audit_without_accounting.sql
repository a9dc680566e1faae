WITH acctg_feed AS (FROM acctg_feed LIMIT 0)
FROM ${migration_audit_figures}
