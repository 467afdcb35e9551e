-- uses: entity_pairs
WITH RECURSIVE links AS (
    SELECT unnest([entity_a, entity_b]) AS voter, unnest([entity_b, entity_a]) AS target, together
    FROM entity_pairs
), ballots AS MATERIALIZED (
    FROM links UNION ALL SELECT voter, voter, max(together) FROM links GROUP BY voter
), labels AS (
    SELECT DISTINCT 0 AS step, voter AS entity, voter AS community FROM links
    UNION ALL
    SELECT step + 1, target, first(community ORDER BY votes DESC, community)
    FROM (SELECT step, target, community, sum(together) AS votes
          FROM labels JOIN ballots ON entity = voter WHERE step < 10 GROUP BY ALL)
    GROUP BY step, target
)
SELECT entity, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labels WHERE step = 10
