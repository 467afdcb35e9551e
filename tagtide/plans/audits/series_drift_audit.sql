-- uses: window_counts
WITH recomputed AS (
    SELECT entity, window_end AS ts, cnt FROM window_counts WHERE source = 'archive'
), points AS (
    SELECT entity, make_timestamp(epoch_us(ts)) AS ts, max(frequency) AS frequency,
           count(*) AS copies
    FROM entity_series GROUP BY ALL
)
SELECT date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (cnt = frequency) AS agreeing,
       count(*) FILTER (cnt != frequency) AS differing,
       count(*) FILTER (frequency IS NULL) AS missing,
       count(*) FILTER (cnt IS NULL) AS extra,
       count(*) FILTER (copies > 1) AS repeated
FROM recomputed FULL JOIN points USING (entity, ts) GROUP BY ALL
