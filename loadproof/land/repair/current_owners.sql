-- Accounting's latest record of each owner number.
SELECT owner_number, owner_name, extracted_at
FROM ${feed_entries}
WHERE feed_name = 'OWNER' AND owner_number IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY owner_number ORDER BY extracted_at DESC, owner_name DESC)
