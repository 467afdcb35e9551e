-- uses: occurrences stop_list
SELECT *, count(*) OVER (PARTITION BY entity) AS uses
FROM (SELECT DISTINCT id, entity FROM occurrences
      WHERE source = 'archive' AND entity NOT IN (FROM stop_list))
