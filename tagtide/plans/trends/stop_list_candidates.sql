-- uses: occurrences stop_list
WITH leaders AS (
    SELECT ms // 600000 AS bucket, entity
    FROM occurrences WHERE source = 'archive' GROUP BY bucket, entity
    QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY count(*) DESC, entity) <= 10
)
SELECT entity, count(*) AS top_buckets,
       (SELECT count(DISTINCT bucket) FROM leaders) AS active_buckets,
       entity IN (FROM stop_list) AS listed
FROM leaders GROUP BY entity
HAVING 2 * count(*) >= (SELECT count(DISTINCT bucket) FROM leaders)
