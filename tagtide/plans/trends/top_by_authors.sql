-- uses: windowed_occurrences stop_list
WITH counted AS (
    SELECT window_end, entity, count(DISTINCT author) AS authors
    FROM windowed_occurrences
    WHERE source = 'archive' AND author IS NOT NULL AND entity NOT IN (FROM stop_list)
    GROUP BY ALL
)
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY authors DESC, entity))::INT AS rank,
       entity, authors
FROM counted QUALIFY rank <= 10
