-- uses: occurrences
SELECT entity, count(*) AS cnt FROM occurrences WHERE source = 'archive' GROUP BY entity
