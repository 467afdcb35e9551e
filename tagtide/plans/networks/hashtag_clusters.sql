-- uses: entity_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([entity_a, entity_b]) AS here, unnest([entity_b, entity_a]) AS there
    FROM entity_pairs
    WHERE entity_a[1] = '#' AND entity_b[1] = '#' AND 10 * together >= uses_a + uses_b - together
), reached AS (
    SELECT entity, entity AS here FROM entity_uses WHERE entity[1] = '#'
    UNION SELECT entity, there FROM reached JOIN links USING (here)
)
SELECT entity, min(here) AS cluster_label, count(DISTINCT here) AS cluster_size
FROM reached GROUP BY entity
