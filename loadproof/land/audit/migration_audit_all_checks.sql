WITH log AS MATERIALIZED ${all_findings}
FROM ${review_report}
