-- uses: entity_uses
SELECT a.entity AS entity_a, b.entity AS entity_b, a.uses AS uses_a, b.uses AS uses_b,
       count(*) AS together
FROM entity_uses a JOIN entity_uses b ON a.id = b.id AND a.entity < b.entity
GROUP BY ALL HAVING together >= 2
