WITH owners AS (
    SELECT owner_id, upper(rtrim(owner_number, ' ')) AS owner_number, upper(rtrim(owner_name, ' ')) AS name
    FROM land_owner
), feed AS (
    SELECT DISTINCT owner_number, upper(rtrim(owner_name, ' ')) AS name
    FROM ${feed_entries}
    WHERE feed_name = 'OWNER' AND owner_number IS NOT NULL
), wide AS (
    -- levenshtein counts bytes, so each longer character borrows a small letter, which no folded name has.
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters,
        if(length(letters) <= 26, 'abcdefghijklmnopqrstuvwxyz', error('too many non-ASCII letters')) AS stand_ins
    FROM (SELECT unnest(regexp_extract_all(name, '[^[:ascii:]]')) AS letter
          FROM (FROM owners UNION ALL BY NAME FROM feed))
), lost AS MATERIALIZED (
    SELECT owner_id, translate(name, letters, stand_ins) AS name
    FROM owners ANTI JOIN feed USING (owner_number), wide
    WHERE name != ''
), strange AS MATERIALIZED (
    SELECT owner_number, translate(name, letters, stand_ins) AS name
    FROM feed ANTI JOIN owners USING (owner_number), wide
    WHERE name != ''
)
SELECT owner_id, owner_number AS feed_owner_number, min(levenshtein(lost.name, strange.name))::INTEGER AS distance
FROM lost JOIN strange ON length(lost.name) BETWEEN length(strange.name) - 2 AND length(strange.name) + 2
WHERE levenshtein(lost.name, strange.name) <= 2
GROUP BY ALL
