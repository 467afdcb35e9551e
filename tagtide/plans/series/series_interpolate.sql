-- uses: show_seconds
WITH knots AS (
    SELECT *, false AS filled FROM show_seconds
    UNION ALL
    SELECT entity, epoch(TIMESTAMP '2024-10-19 22:00:10')::BIGINT AS origin, 0, true
    FROM show_seconds GROUP BY entity HAVING min(t) > origin
), gaps AS (
    SELECT entity, t AS t0, frequency::HUGEINT AS c0,
           lead(t) OVER in_order AS t1, (lead(frequency) OVER in_order)::HUGEINT AS c1
    FROM knots WINDOW in_order AS (PARTITION BY entity ORDER BY t)
), steps AS (
    SELECT *, unnest(range(t0 + 10, t1, 10)) AS t FROM gaps
)
SELECT entity, epoch_ms(t * 1000) AS ts, frequency, filled FROM knots
UNION ALL
SELECT entity, epoch_ms(t * 1000), ((c0 * (t1 - t) + c1 * (t - t0)) // (t1 - t0))::BIGINT, true
FROM steps
