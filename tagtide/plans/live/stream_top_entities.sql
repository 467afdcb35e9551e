-- uses: ranked_counts
SELECT window_end,
       strftime(window_end, '%Y-%m-%dT%H:%M:%S.%gZ') || ','
       || string_agg(entity || ',' || cnt, ',' ORDER BY rank) AS line
FROM ranked_counts WHERE source = 'envelope' GROUP BY window_end
