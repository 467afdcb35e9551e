-- uses: window_counts stop_list
SELECT *,
       (row_number() OVER (PARTITION BY source, window_end ORDER BY cnt DESC, entity))::INT AS rank
FROM window_counts WHERE entity NOT IN (FROM stop_list)
QUALIFY rank <= 10
