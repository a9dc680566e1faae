SELECT 'provision' AS table_name, provision_id AS record_id,
    coalesce(paid_by_code, 'COMP') AS paid_by_code,
    coalesce(jib_category_code, 'MISC') AS jib_category_code,
    if(len(with_ids) > 0, with_ids[1].bill_to_number, 'CC4000') AS bill_to_number,
    NULL AS payment_method_code,
    p.paid_by_code IS NULL OR p.jib_category_code IS NULL OR coalesce(len(with_ids), 0) = 0 AS changed
FROM (SELECT *, [b FOR b IN bill_tos IF b.bill_to_id IS NOT NULL] AS with_ids FROM provision) p
UNION ALL
SELECT 'payee', payee_id, NULL, NULL, NULL, coalesce(payment_method_code, 'CHK'), payment_method_code IS NULL
FROM payee
