-- uses: occurrences
SELECT entity || ',' || count(*) AS line FROM occurrences WHERE source = 'archive' GROUP BY entity
