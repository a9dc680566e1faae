WITH log AS MATERIALIZED (
    FROM ${check_order_lines}
    UNION ALL FROM ${check_order_relations}
    UNION ALL FROM ${check_order_totals_and_duplicates}
)
FROM ${review_report}
