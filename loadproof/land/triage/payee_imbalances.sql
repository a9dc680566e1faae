SELECT provision_id, agreement_id, provision_amount,
    sum(payee_amount)::DECIMAL(28, 2) AS payee_total,
    (payee_total - provision_amount)::DECIMAL(28, 2) AS difference,
    count(*) AS payee_count,
    count(*) - count(payee_amount) AS missing_amounts
FROM provision JOIN payee USING (provision_id)
GROUP BY provision_id, agreement_id, provision_amount
HAVING difference != 0
