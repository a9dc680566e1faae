SELECT agreement_tract_id, agreement_id,
    count(*) AS lessor_lines, sum(interest_decimal)::DECIMAL(28, 8) AS lessor_share
FROM agreement_tract JOIN tract_doi USING (agreement_tract_id)
WHERE upper(rtrim(interest_type_code, ' ')) = 'LESSOR'
GROUP BY ALL
HAVING lessor_share > 1 + lessor_lines * 0.00000001
