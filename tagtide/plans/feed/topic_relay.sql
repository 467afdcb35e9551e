-- uses: tracked_tweets
SELECT record_id, NULL::VARCHAR AS message_key, encode(payload) AS message_bytes FROM tracked_tweets
