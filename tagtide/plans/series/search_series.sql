-- uses: show_points
WITH tokens AS (
    SELECT DISTINCT request_id,
           unnest(regexp_split_to_array(search_text, '[^a-zA-Z0-9#@]')) AS entity
    FROM dashboard_requests WHERE kind = 'search'
)
SELECT request_id, entity, ts, frequency
FROM tokens LEFT JOIN show_points USING (entity) WHERE left(entity, 1) IN ('#', '@')
