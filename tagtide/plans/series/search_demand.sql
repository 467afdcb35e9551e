WITH meant AS (
    SELECT DISTINCT request_id, regexp_split_to_array(search_text, '[^a-zA-Z0-9#@]') AS typed,
           lower(unnest(regexp_split_to_array(search_text, '[^a-zA-Z0-9#@_]'))) AS entity
    FROM dashboard_requests WHERE kind = 'search'
)
SELECT entity, count(*) AS searches,
       count(*) FILTER (NOT list_contains(typed, entity)) AS literal_misses,
       entity IN (SELECT entity FROM entity_series) AS has_series
FROM meant WHERE left(entity, 1) IN ('#', '@') GROUP BY entity
