WITH tracts(area, record_id, old_number) AS (
    SELECT 'AgreementTract', agreement_tract_id, tract_number FROM agreement_tract
    UNION ALL
    SELECT 'AssetTract', asset_tract_id, tract_number FROM asset_tract
    UNION ALL
    SELECT 'AreaTract', area_tract_id, tract_number FROM ${unit_tracts}
), malformed AS (
    SELECT *,
        trim(translate(old_number, '０１２３４５６７８９', '0123456789'), E' \t\r\n' || chr(160)) AS plain,
        if(regexp_full_match(plain, '[0-9]+(\.0+)?'), try_cast(split_part(plain, '.', 1) AS INTEGER), NULL) AS whole
    FROM tracts
    WHERE NOT regexp_full_match(old_number, '[0-9]{4} *')
)
SELECT area, record_id, old_number,
    if(whole < 10000, printf('%04d', whole), NULL) AS new_number,
    if(new_number IS NULL, 'manual', 'restored') AS outcome
FROM malformed
