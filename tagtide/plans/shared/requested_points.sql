-- uses: checked_requests
WITH names AS (
    SELECT request_id, unnest(list_distinct(entities)) AS entity
    FROM checked_requests WHERE status = 'ok'
), found AS (
    SELECT request_id, entity, ts, frequency
    FROM checked_requests JOIN names USING (request_id) JOIN entity_series USING (entity)
    WHERE start IS NULL OR (ts > start AND ts <= stop)
)
SELECT request_id, status, entity, ts, frequency
FROM checked_requests LEFT JOIN names USING (request_id) LEFT JOIN found USING (request_id, entity)
