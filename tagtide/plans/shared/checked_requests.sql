WITH bounded AS (
    SELECT request_id, coalesce(entities, []) AS entities,
           nullif(start_text, '') AS start_text, try_cast(start_text AS TIMESTAMP) AS start,
           nullif(stop_text, '') AS stop_text, try_cast(stop_text AS TIMESTAMP) AS stop
    FROM dashboard_requests WHERE kind = 'data'
)
SELECT *,
       CASE WHEN (start_text IS NULL) != (stop_text IS NULL) THEN 'lone_bound'
            WHEN len(entities) > 10 THEN 'too_many'
            WHEN strftime(start, '%Y-%m-%dT%H:%M:%SZ') IS DISTINCT FROM start_text
              OR strftime(stop, '%Y-%m-%dT%H:%M:%SZ') IS DISTINCT FROM stop_text THEN 'bad_time'
            ELSE 'ok' END AS status
FROM bounded
