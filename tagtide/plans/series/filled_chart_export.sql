-- uses: checked_requests
WITH accepted AS (
    SELECT request_id, entities, coalesce(start, TIMESTAMP '2024-10-19 22:00:00') AS start,
           coalesce(stop, TIMESTAMP '2024-10-20 06:00:00') AS stop
    FROM checked_requests WHERE status = 'ok'
), names AS (
    SELECT request_id, unnest(list_distinct(entities)) AS entity, start, stop,
           epoch(start)::BIGINT // 10 * 10 + 10 AS origin,
           epoch(stop)::BIGINT // 10 * 10 - 180 AS tail_end
    FROM accepted
), stored AS (
    SELECT request_id, entity, origin, epoch_us(ts) // 1000000 AS t, frequency::HUGEINT AS c
    FROM names JOIN entity_series USING (entity) WHERE ts > start AND ts <= stop
), knots AS (
    SELECT request_id, entity, t, c, false AS filled FROM stored
    UNION ALL
    SELECT request_id, entity, origin, 0, true FROM stored GROUP BY ALL HAVING min(t) > origin
), gaps AS (
    SELECT request_id, entity, t AS t0, c AS c0,
           lead(t) OVER in_order AS t1, lead(c) OVER in_order AS c1
    FROM knots WINDOW in_order AS (PARTITION BY request_id, entity ORDER BY t, c)
), tails AS (
    SELECT request_id, entity, coalesce(max(t) + 10, names.origin) AS first_zero, tail_end
    FROM names LEFT JOIN stored USING (request_id, entity)
    GROUP BY request_id, entity, names.origin, tail_end
), points AS (
    FROM knots
    UNION ALL
    SELECT request_id, entity, t, (c0 * (t1 - t) + c1 * (t - t0)) // (t1 - t0), true
    FROM (SELECT *, unnest(range(t0 + 10, t1, 10)) AS t FROM gaps)
    UNION ALL
    SELECT request_id, entity, unnest(range(first_zero, tail_end, 10)), 0, true FROM tails
), lists AS (
    SELECT request_id, entity, count(t) AS size, count_if(filled) AS added, sum(c) AS total,
           coalesce(list({'time': strftime(epoch_ms(t * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'),
                          'count': c::BIGINT} ORDER BY t, c) FILTER (t IS NOT NULL), []) AS items
    FROM names LEFT JOIN points USING (request_id, entity) GROUP BY ALL
)
SELECT request_id, count(entity)::INT AS entity_count,
       coalesce(sum(size), 0)::BIGINT AS point_count,
       coalesce(sum(added), 0)::BIGINT AS filled_count,
       try_cast(coalesce(sum(total), 0) AS BIGINT) AS count_sum,
       concat('{"entities":{',
              string_agg(to_json(entity) || ':' || to_json(items), ','
                         ORDER BY to_json(entity)::VARCHAR),
              '}}') AS body
FROM accepted LEFT JOIN lists USING (request_id) GROUP BY request_id
