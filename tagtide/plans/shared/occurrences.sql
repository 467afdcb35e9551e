-- uses: tweets
SELECT source, id, tweet_id, record_id, arrived_at, author, ms, ts, unnest(entities) AS entity
FROM tweets
