-- uses: occurrences
SELECT epoch_ms((epoch_us(arrived_at) // 10000000 + 1) * 10000) AS window_end, entity,
       count(*) AS cnt
FROM occurrences WHERE source = 'topic' GROUP BY ALL
