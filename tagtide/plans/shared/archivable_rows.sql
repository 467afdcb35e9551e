-- uses: tweets
SELECT source, record_id, pull_id, entry_pos, tweet_id AS id, ts AS created_at,
       coalesce(doc ->> '$.user.screen_name', '') AS author_name,
       coalesce((doc ->> 'in_reply_to_status_id')::BIGINT, 0) != 0 AS is_reply,
       (doc ->> 'retweeted_status') IS NOT NULL AS is_retweet,
       text AS tweet_text, payload AS tweet_json
FROM tweets WHERE tweet_id IS NOT NULL AND text IS NOT NULL
