-- uses: requested_points
WITH lists AS (
    SELECT request_id, status, entity, count(ts) AS size,
           coalesce(list({'time': strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ'), 'count': frequency}
                         ORDER BY ts, frequency) FILTER (ts IS NOT NULL), []) AS points
    FROM requested_points GROUP BY ALL
)
SELECT request_id, status,
       if(status = 'ok', count(entity), NULL)::INT AS entity_count,
       if(status = 'ok', sum(size), NULL)::BIGINT AS point_count,
       CASE status
           WHEN 'lone_bound' THEN '{"error":"Please provide both start and stop"}'
           WHEN 'too_many' THEN '{"error":"Too many entities requested"}'
           WHEN 'bad_time' THEN '{"error":"Time in format YYYY-mm-ddTHH:MM:SSZ"}'
           ELSE concat('{"entities":{',
                       string_agg(to_json(entity) || ':' || to_json(points), ','
                                  ORDER BY to_json(entity)::VARCHAR),
                       '}}')
       END AS body
FROM lists GROUP BY request_id, status
