-- uses: tweets
WITH in_range AS (
    SELECT ms, unnest(entities) AS entity FROM tweets
    WHERE source = 'archive'
      AND created_at > '2024-10-19 22:30:00Z' AND created_at < '2024-10-19 23:30:00Z'
), fresh AS (
    SELECT entity, epoch_ms((ms // 10000 + step) * 10000) AS ts, count(*) AS frequency
    FROM in_range, range(1, 61) steps(step)
    WHERE ts BETWEEN '2024-10-19 22:45:00' AND '2024-10-19 23:30:00'
    GROUP BY ALL
)
SELECT * FROM entity_series ANTI JOIN fresh USING (entity, ts)
UNION ALL SELECT * FROM fresh
