WITH RECURSIVE links AS MATERIALIZED ${entity_links}, reach(entity, hops, origin) USING KEY (entity) AS (
    SELECT {kind: 'AGR', id: agreement_id}, 0, agreement_id
    FROM agreement
    WHERE term IS NULL OR term_unit IS NULL OR expire_date_calc IS NULL
    UNION ALL
    SELECT there, min(hops) + 1, min(origin)
    FROM reach JOIN links ON here = entity
    WHERE NOT EXISTS (FROM recurring.reach known WHERE known.entity = there)
    GROUP BY there
)
SELECT entity.kind AS entity_type, entity.id AS entity_id, hops, origin AS source_agreement_id FROM reach
