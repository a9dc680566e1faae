WITH lines AS ${order_lines}, judged(area, checklist, record_id, problem) AS (
    SELECT 'orders', 'order_total', o_orderkey,
        if(sum(l_extendedprice) != try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)),
           'The order''s total is not the sum of its lines', NULL)
    FROM orders JOIN lines ON l_orderkey = o_orderkey
    GROUP BY o_orderkey, o_totalprice
    UNION ALL
    SELECT 'lineitem', 'line_duplicates', l_orderkey,
        if(count(*) > 1, 'Several lines of the order share a number', NULL)
    FROM lines
    GROUP BY l_orderkey, l_linenumber
)
FROM ${verdicts}
