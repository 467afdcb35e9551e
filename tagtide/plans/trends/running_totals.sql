-- uses: tweets
WITH minutes AS (
    SELECT entity, epoch_ms((ms // 60000 + 1) * 60000) AS minute_end, count(*) AS cnt
    FROM (SELECT ms, unnest(entities || ['total_tweets']) AS entity
          FROM tweets WHERE source = 'archive')
    GROUP BY ALL
)
SELECT *, (sum(cnt) OVER (PARTITION BY entity ORDER BY minute_end))::BIGINT AS total FROM minutes
