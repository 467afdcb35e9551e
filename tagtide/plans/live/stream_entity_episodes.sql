-- uses: occurrences
WITH marked AS (
    SELECT entity, ts, ms - lag(ms) OVER (PARTITION BY entity ORDER BY ms) > 600000 AS after_pause
    FROM occurrences WHERE source = 'topic'
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY entity ORDER BY ts) AS episode
    FROM marked
)
SELECT entity, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS cnt
FROM numbered GROUP BY entity, episode
