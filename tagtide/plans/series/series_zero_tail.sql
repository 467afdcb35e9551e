-- uses: show_seconds
WITH ends AS (
    SELECT entity, coalesce(max(t), epoch(TIMESTAMP '2024-10-19 22:00:00')::BIGINT) AS t
    FROM (SELECT DISTINCT entity FROM entity_series) LEFT JOIN show_seconds USING (entity)
    GROUP BY entity
)
SELECT entity, epoch_ms(t * 1000) AS ts, frequency, false AS filled FROM show_seconds
UNION ALL
SELECT entity,
       epoch_ms(1000 * unnest(range(t + 10, epoch(TIMESTAMP '2024-10-20 05:57:00')::BIGINT, 10))),
       0, true
FROM ends
