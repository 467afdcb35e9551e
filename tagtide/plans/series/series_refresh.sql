WITH cached AS (
    FROM series_snapshot
    ANTI JOIN (SELECT unnest(entities) AS entity FROM dashboard_requests WHERE kind = 'purge')
    USING (entity)
), ends AS (
    SELECT entity, max(ts) AS cached_until FROM cached GROUP BY entity
), points AS (
    SELECT entity, ts, frequency, 'cached' AS origin FROM cached
    UNION ALL
    SELECT entity, ts, frequency, 'reloaded' FROM entity_series ANTI JOIN ends USING (entity)
    UNION ALL
    SELECT entity, ts, frequency, 'extended' FROM entity_series JOIN ends USING (entity)
    WHERE ts > cached_until AND cached_until < '2024-10-20 05:59:30Z'
)
SELECT * FROM points WHERE ts > '2024-10-19 22:00:00Z' AND ts <= '2024-10-20 06:00:00Z'
