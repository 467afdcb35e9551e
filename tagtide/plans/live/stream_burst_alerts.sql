-- uses: occurrences stop_list
WITH buckets AS (
    SELECT ms // 600000 AS bucket, entity, count(*) AS cnt FROM occurrences
    WHERE source = 'topic' AND entity NOT IN (FROM stop_list) GROUP BY ALL
)
SELECT epoch_ms(bucket * 600000) AS bucket_start, entity, cnt,
       coalesce(sum(cnt) OVER (PARTITION BY entity ORDER BY bucket
                               RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0)::BIGINT
       AS baseline_cnt
FROM buckets QUALIFY cnt >= 3 AND 2 * cnt >= baseline_cnt
