-- uses: windowed_occurrences
SELECT window_end, entity,
       count(*) FILTER (epoch_us(arrived_at) < epoch_us(window_end) + 60000000) AS on_time_cnt,
       count(*) AS cnt
FROM windowed_occurrences WHERE source = 'topic'
GROUP BY ALL HAVING cnt > on_time_cnt
