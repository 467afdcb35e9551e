-- uses: tweets
WITH listed AS (
    SELECT source, record_id, ts, unnest(hashtags || mentions) AS entity, false AS in_quote
    FROM tweets
    UNION ALL SELECT source, record_id, ts, unnest(quoted), true FROM tweets
)
SELECT record_id, ts, entity, if(entity[1] = '#', 'hashtag', 'mention') AS kind, in_quote
FROM listed WHERE source = 'topic'
