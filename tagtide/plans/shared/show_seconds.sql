-- uses: show_points
SELECT entity, epoch_us(ts) // 1000000 AS t, max(frequency) AS frequency
FROM show_points GROUP BY ALL
