WITH offsets AS (
    SELECT min(record_id) FILTER (arrived_at >= '2024-10-20 02:00:00Z') AS second_part,
           min(record_id) FILTER (arrived_at >= '2024-10-20 04:00:00Z') AS replayed
    FROM tweet_topic
)
SELECT 'live' AS consumer_group, record_id, if(record_id >= second_part, 2, 1) AS run,
       arrived_at, payload
FROM tweet_topic, offsets
UNION ALL
SELECT 'replay', record_id, 1, arrived_at, payload FROM tweet_topic, offsets
WHERE record_id >= replayed
