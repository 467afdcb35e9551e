-- uses: checked_requests
WITH RECURSIVE named AS (
    SELECT request_id, unnest(list_distinct(entities)) AS entity,
           if(start IS NULL, 'default', 'forced') AS wish,
           coalesce(start, TIMESTAMP '2024-10-19 22:00:00') AS start,
           coalesce(stop, TIMESTAMP '2024-10-20 06:00:00') AS stop
    FROM checked_requests WHERE status = 'ok'
    UNION ALL
    SELECT request_id, unnest(list_distinct(entities)), 'purge', NULL, NULL
    FROM dashboard_requests WHERE kind = 'purge'
), steps AS MATERIALIZED (
    SELECT named.*, requested_at::TIMESTAMP AS asked,
           row_number() OVER (PARTITION BY entity ORDER BY requested_at, request_id) AS step,
           (SELECT coalesce(list({'ts': ts::TIMESTAMP, 'frequency': frequency}), [])
            FROM entity_series s
            WHERE s.entity = named.entity AND ts <= stop AND ts <= requested_at) AS readable
    FROM named JOIN dashboard_requests USING (request_id)
), cache AS (
    SELECT entity, 0::BIGINT AS step, '' AS action, readable[:0] AS fetched, readable[:0] AS points,
           NULL::TIMESTAMP AS guard
    FROM steps WHERE step = 1
    UNION ALL
    SELECT entity, step, action, fetched,
           if(action IN ('purge', 'forced'), fetched, points || fetched),
           CASE WHEN action IN ('guarded', 'fresh') THEN guard
                WHEN action != 'purge' THEN asked + INTERVAL 30 SECONDS END
    FROM (
        SELECT *, list_filter(readable, lambda point: point.ts > CASE
                      WHEN action IN ('forced', 'loaded') THEN start
                      WHEN action = 'extended' THEN newest END) AS fetched
        FROM (
            SELECT steps.*, points, guard, list_max(points).ts AS newest,
                   CASE WHEN wish != 'default' THEN wish WHEN asked < guard THEN 'guarded'
                        WHEN newest IS NULL THEN 'loaded'
                        WHEN stop > newest + INTERVAL 30 SECONDS THEN 'extended'
                        ELSE 'fresh' END AS action
            FROM cache JOIN steps ON steps.entity = cache.entity AND steps.step = cache.step + 1))
), shown AS (
    SELECT request_id, entity, action, len(fetched) AS fetched,
           [point.frequency FOR point IN points IF point.ts > start AND point.ts <= stop] AS counts
    FROM cache JOIN steps USING (entity, step) WHERE wish != 'purge'
)
SELECT request_id, entity, action, fetched, len(counts) AS point_count,
       try_cast(coalesce(list_sum(counts), 0) AS BIGINT) AS count_sum
FROM shown
