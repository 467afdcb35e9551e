-- uses: window_counts stop_list
WITH counts AS (
    FROM window_counts WHERE source = 'archive' AND entity NOT IN (FROM stop_list)
), compared AS (
    SELECT now.window_end, now.entity, now.cnt, coalesce(earlier.cnt, 0) AS previous_cnt
    FROM counts now LEFT JOIN counts earlier
      ON earlier.entity = now.entity AND earlier.window_end = now.window_end - INTERVAL 600 SECOND
)
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end
                           ORDER BY cnt - previous_cnt DESC, entity))::INT AS rank,
       entity, cnt, previous_cnt
FROM compared WHERE cnt > previous_cnt QUALIFY rank <= 10
