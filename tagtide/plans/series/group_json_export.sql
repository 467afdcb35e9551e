-- uses: chart_members show_points
WITH lists AS (
    SELECT group_name, entity, count(ts) AS size,
           coalesce(list({'time': strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ'), 'count': frequency}
                         ORDER BY ts, frequency) FILTER (ts IS NOT NULL), []) AS points
    FROM (SELECT DISTINCT group_name FROM entity_groups)
    LEFT JOIN (SELECT DISTINCT group_name, entity FROM chart_members) USING (group_name)
    LEFT JOIN show_points USING (entity)
    GROUP BY ALL
)
SELECT group_name, count(entity)::INT AS entity_count, sum(size)::BIGINT AS point_count,
       concat('{"entities":{',
              string_agg(to_json(entity) || ':' || to_json(points), ','
                         ORDER BY to_json(entity)::VARCHAR),
              '}}') AS body
FROM lists GROUP BY group_name
