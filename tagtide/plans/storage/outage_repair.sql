-- uses: tweets
WITH gaps AS (
    SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end
    FROM (SELECT DISTINCT ts FROM entity_series)
    QUALIFY gap_end > gap_start + INTERVAL 10 SECOND
), nearby AS (
    SELECT ms, unnest(entities) AS entity
    FROM tweets SEMI JOIN gaps
      ON created_at > gap_start - INTERVAL 600 SECOND AND created_at < gap_end
    WHERE source = 'archive'
), counts AS (
    SELECT entity, epoch_ms((ms // 10000 + step) * 10000) AS ts, count(*) AS frequency
    FROM nearby, range(1, 61) steps(step) GROUP BY ALL
)
SELECT * FROM counts SEMI JOIN gaps ON ts > gap_start AND ts < gap_end
