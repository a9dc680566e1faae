WITH lines AS ${order_lines}, judged(area, checklist, record_id, problem) AS (
    SELECT 'customer', 'customer_has_order', c_custkey,
        if(c_custkey IN (SELECT o_custkey FROM orders), NULL, 'The customer has no order')
    FROM customer
    UNION ALL
    SELECT 'orders', 'order_customer', o_orderkey,
        if(o_custkey IN (SELECT c_custkey FROM customer), NULL, 'The order has no known customer')
    FROM orders
    UNION ALL
    SELECT 'orders', 'order_line_roles', o_orderkey,
        CASE
            WHEN count(*) FILTER (l_linestatus = 'F') = 0 THEN 'The order has no finished line'
            WHEN count(*) FILTER (l_returnflag = 'N') = 0 THEN 'The order has no line that was kept'
        END
    FROM orders LEFT JOIN lines ON l_orderkey = o_orderkey
    GROUP BY o_orderkey
    UNION ALL
    SELECT 'lineitem', 'line_status_pair', l_orderkey,
        if(l_linestatus IN ('F', 'O') AND upper(rtrim(o_orderstatus, ' ')) IN (l_linestatus, 'P'),
           NULL, 'The line''s status does not fit its order''s')
    FROM lines JOIN orders ON l_orderkey = o_orderkey
)
FROM ${verdicts}
