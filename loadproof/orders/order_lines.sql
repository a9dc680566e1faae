-- The order lines, with exact amounts and with codes in the form in which they compare.
SELECT * REPLACE (
    try_cast(l_quantity::VARCHAR AS DECIMAL(18, 2)) AS l_quantity,
    try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS l_extendedprice,
    try_cast(l_discount::VARCHAR AS DECIMAL(18, 2)) AS l_discount,
    try_cast(l_tax::VARCHAR AS DECIMAL(18, 2)) AS l_tax,
    upper(rtrim(l_returnflag, ' ')) AS l_returnflag,
    upper(rtrim(l_linestatus, ' ')) AS l_linestatus
)
FROM lineitem
