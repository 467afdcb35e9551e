-- uses: stop_list
WITH ranked AS (
    SELECT ts, entity, max(frequency) AS cnt,
           row_number() OVER (PARTITION BY ts ORDER BY cnt DESC, entity) AS rank
    FROM entity_series WHERE lower(entity) NOT IN (FROM stop_list)
    GROUP BY ts, entity QUALIFY rank <= 10
)
SELECT ts AS window_end,
       strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') || ','
       || string_agg(entity || ',' || cnt, ',' ORDER BY rank) AS line
FROM ranked GROUP BY ts
