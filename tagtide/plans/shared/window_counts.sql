-- uses: windowed_occurrences
SELECT source, window_end, entity, count(*) AS cnt FROM windowed_occurrences GROUP BY ALL
