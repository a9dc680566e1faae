SELECT class_code, type_code, rights_type_code, tract_status_code,
    count(*) AS tract_count,
    count(DISTINCT agreement_id) AS agreement_count,
    min(agreement_id) AS first_agreement_id
FROM ${tract_code_matches}
WHERE NOT matched
GROUP BY ALL
