WITH cached AS (
    SELECT entity, ts, max(frequency) AS shown FROM series_snapshot GROUP BY ALL
), points AS (
    SELECT entity, ts, max(frequency) AS actual FROM entity_series GROUP BY ALL
), spans AS (
    SELECT entity, min(ts) AS first_ts, max(ts) AS last_ts FROM cached GROUP BY entity
)
SELECT entity, count(shown) AS cached, count(*) FILTER (shown != actual) AS stale,
       count(*) FILTER (actual IS NULL) AS orphaned,
       count(*) FILTER (shown IS NULL AND ts BETWEEN first_ts AND last_ts) AS skipped,
       stale + orphaned + skipped > 0 AS needs_purge
FROM cached FULL JOIN points USING (entity, ts) JOIN spans USING (entity)
GROUP BY entity
