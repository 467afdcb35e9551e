-- uses: entity_pairs
SELECT entity_a, entity_b, together,
       together * (SELECT count(DISTINCT id) FROM entity_uses) / (uses_a * uses_b) AS lift
FROM entity_pairs
