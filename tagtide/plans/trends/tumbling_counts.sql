-- uses: occurrences
SELECT epoch_ms((ms // 10000 + 1) * 10000) AS window_end, entity, count(*) AS cnt
FROM occurrences WHERE source = 'archive' GROUP BY ALL
