WITH log AS MATERIALIZED ${logged_findings}
FROM ${review_report}
