WITH lines AS ${order_lines}, judged(area, checklist, record_id, problem) AS (
    SELECT 'lineitem',
        unnest(['line_ship_date', 'line_supplier', 'line_tax', 'line_rate_cap', 'line_open_return']),
        l_orderkey,
        unnest([
            CASE
                WHEN l_linestatus IS NULL THEN 'l_linestatus is missing'
                WHEN l_linestatus = 'F' AND l_shipdate IS NULL THEN 'A finished line has no ship date'
                WHEN l_linestatus != 'F' AND l_shipdate IS NOT NULL THEN 'An unfinished line has a ship date'
            END,
            if(l_suppkey IS NULL AND l_returnflag != 'R', 'l_suppkey is missing', NULL),
            if(coalesce(l_tax, 0) > coalesce(l_discount, 0), 'l_tax is greater than l_discount', NULL),
            if(list_sum([l_tax, l_discount]) > 0.15, 'l_tax + l_discount exceeds 0.15', NULL),
            if(l_returnflag IN ('R', 'A') AND l_linestatus = 'O', 'An open line was returned', NULL)
        ])
    FROM lines
)
FROM ${verdicts}
UNION ALL
SELECT 'lineitem', 'line_fields', l_orderkey,
    if(l_partkey IS NULL OR l_quantity IS NULL, 'FAIL', if(l_shipdate IS NULL, 'CHECK', 'PASS')) AS status,
    coalesce(if(status = 'CHECK', 'Please confirm: ', '') || list_aggr(list_where(
        ['l_partkey', 'l_quantity', 'l_shipdate'], [l_partkey IS NULL, l_quantity IS NULL, l_shipdate IS NULL]
    ), 'string_agg', ' is missing; ') || ' is missing; ', 'PASS')
FROM lines
