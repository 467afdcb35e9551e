-- uses: tweets
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT unnest(entities || ['total_tweets']) AS entity, epoch_us(arrived_at) AS arrival
    FROM tweets WHERE source = 'topic'
), firings AS (
    SELECT entity, min(arrival) + 60000000 AS due FROM arrivals GROUP BY entity
    UNION ALL
    SELECT entity, min(arrival) + 60000000
    FROM firings JOIN arrivals USING (entity) WHERE arrival >= due GROUP BY entity
)
SELECT entity, make_timestamp(due) AS fired_at, count(*) AS cnt
FROM firings JOIN arrivals USING (entity) WHERE arrival < due GROUP BY ALL
