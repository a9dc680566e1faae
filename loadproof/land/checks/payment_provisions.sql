-- The provisions that oblige the company to pay.
SELECT *
FROM provision
WHERE upper(rtrim(provision_type_code, ' ')) IN (
    'BN', 'COMPROY', 'DBN', 'DRILL', 'EXT', 'MIN', 'MR', 'P1', 'RA',
    'RN', 'ROWPAY', 'ROY', 'SI', 'SPF', 'SUR', 'SURPAY', 'SURPAYWELL', 'MSPT'
)
