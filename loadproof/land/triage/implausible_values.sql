WITH doubts(table_name, record_id, column_name, problem, value) AS (
    SELECT 'agreement', agreement_id, name, 'placeholder_date', day::VARCHAR
    FROM agreement UNPIVOT (day FOR name IN (expire_date_calc, extended_exp_date_calc))
    WHERE day < DATE '1901-01-01' OR day >= DATE '2099-01-01'
    UNION ALL
    SELECT 'provision', provision_id, name, 'placeholder_date', day::VARCHAR
    FROM provision UNPIVOT (day FOR name IN (first_call_date, last_call_date))
    WHERE day < DATE '1901-01-01' OR day >= DATE '2099-01-01'
    UNION ALL
    SELECT 'agreement_tract', agreement_tract_id, name, 'negative', acres::VARCHAR
    FROM agreement_tract UNPIVOT (acres FOR name IN (
        gross_acres, gross_reported_acres, first_party_net_acres_calc, group_net_acres_calc,
        company_net_acres_calc, company_nria_calc, responsible_net_acres_calc, net_mineral_acres_calc
    ))
    WHERE acres < 0
    UNION ALL
    SELECT 'payee', payee_id, 'payee_amount', 'not_positive', payee_amount::VARCHAR
    FROM payee
    WHERE payee_amount <= 0
    UNION ALL
    SELECT 'provision', provision_id, 'yes_no', 'neither_yes_nor_no', yes_no
    FROM provision
    WHERE upper(rtrim(yes_no, ' ')) NOT IN ('YES', 'NO')
    UNION ALL
    SELECT 'provision', provision_id, 'last_call_date', 'before_first_call', last_call_date::VARCHAR
    FROM provision
    WHERE last_call_date < first_call_date
    UNION ALL
    SELECT 'provision', provision_id, 'provision_amount', 'not_positive', provision_amount::VARCHAR
    FROM ${payment_provisions}
    WHERE provision_amount <= 0
)
FROM doubts
