SELECT doi_id,
    coalesce(line.billing_decimal, interest_decimal) AS billing_decimal,
    coalesce(line.conveyed_decimal, 1) AS conveyed_decimal,
    line.conveyed_decimal IS NULL OR line.billing_decimal IS NULL AND interest_decimal IS NOT NULL AS changed
FROM tract_doi line
