WITH wanted AS (
    SELECT request_id, requested_at, unnest(list_distinct(entities)) AS entity
    FROM dashboard_requests WHERE kind = 'data'
)
SELECT request_id, wanted.entity, ts, frequency
FROM wanted LEFT JOIN entity_series ON entity_series.entity = wanted.entity AND ts <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id, wanted.entity
                           ORDER BY ts DESC, frequency DESC) = 1
