-- uses: loaded_series
WITH wanted AS (
    SELECT request_id, requested_at::TIMESTAMP AS asked, unnest(list_distinct(entities)) AS entity
    FROM dashboard_requests WHERE kind = 'data'
)
SELECT request_id, wanted.entity, ts, frequency
FROM wanted LEFT JOIN loaded_series ON loaded_series.entity = wanted.entity AND ts <= asked
QUALIFY row_number() OVER (PARTITION BY request_id, wanted.entity
                           ORDER BY ts DESC, frequency DESC) = 1
