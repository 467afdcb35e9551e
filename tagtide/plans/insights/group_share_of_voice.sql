-- uses: occurrences chart_members
WITH counts AS (
    SELECT epoch_ms(ms // 600000 * 600000) AS bucket_start, entity, count(*) AS uses
    FROM occurrences WHERE source = 'archive' GROUP BY ALL
)
SELECT group_name, bucket_start, entity, coalesce(uses, 0) AS cnt,
       cnt / sum(uses) OVER (PARTITION BY group_name, bucket_start) AS share
FROM (SELECT DISTINCT group_name, entity FROM chart_members)
CROSS JOIN (SELECT DISTINCT bucket_start FROM counts)
LEFT JOIN counts USING (bucket_start, entity)
QUALIFY share IS NOT NULL
