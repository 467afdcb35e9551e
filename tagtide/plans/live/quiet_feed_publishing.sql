-- uses: tweets windowed_occurrences
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT unnest(entities || ['total_tweets']) AS entity, epoch_us(arrived_at) AS arrival
    FROM tweets WHERE source = 'topic'
), total_timers AS (
    SELECT entity, min(arrival) AS started FROM arrivals GROUP BY entity
    UNION ALL
    SELECT entity, min(arrival) FROM total_timers JOIN arrivals USING (entity)
    WHERE arrival >= started + 60000000 GROUP BY entity
), timers AS (
    SELECT 'totals' AS kind, started // 10000000 AS tick FROM total_timers
    UNION ALL
    SELECT 'counts', epoch_us(min(arrived_at)) // 10000000
    FROM windowed_occurrences WHERE source = 'topic' GROUP BY window_end, entity
), happenings AS (
    SELECT 'record' AS kind, epoch_us(arrived_at) // 10000000 AS tick FROM tweet_topic
    UNION ALL SELECT kind, tick + 6 FROM timers
    UNION ALL SELECT 'pending', unnest(range(tick, tick + 6)) FROM timers
)
SELECT make_timestamp((tick + 1) * 10000000) AS tick_end,
       count(*) FILTER (kind = 'record') AS records,
       count(*) FILTER (kind = 'counts') AS counts_fired,
       count(*) FILTER (kind = 'totals') AS totals_fired,
       count(*) FILTER (kind = 'pending') AS pending
FROM happenings GROUP BY tick
