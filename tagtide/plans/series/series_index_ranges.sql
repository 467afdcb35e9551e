-- uses: checked_requests
WITH wanted AS (
    SELECT request_id, unnest(list_distinct(entities)) AS entity, start, stop
    FROM checked_requests WHERE status = 'ok'
)
SELECT request_id, wanted.entity, ts, frequency
FROM wanted LEFT JOIN entity_series
ON entity_series.entity = wanted.entity AND (start IS NULL OR (ts > start AND ts <= stop))
