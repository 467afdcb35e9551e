-- uses: tweets stop_list
WITH in_range AS (
    SELECT ms, unnest(entities) AS entity FROM tweets
    WHERE source = 'archive'
      AND created_at > '2024-10-19 22:00:00Z' AND created_at < '2024-10-20 06:00:00Z'
), counts AS (
    SELECT strftime(epoch_ms((ms // 10000 + step) * 10000), '%Y-%m-%dT%H:%M:%S.%gZ') AS time,
           entity, count(*) AS cnt
    FROM in_range, range(1, 61) steps(step) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY time ORDER BY cnt DESC, entity) AS rank
    FROM counts WHERE entity NOT IN (FROM stop_list) QUALIFY rank <= 10
)
SELECT 'counts' AS target, concat_ws(',', time, entity, cnt) AS line FROM counts
UNION ALL
SELECT 'top', time || ',' || string_agg(entity || ',' || cnt, ',' ORDER BY rank)
FROM ranked GROUP BY time
