-- uses: tracked_tweets
SELECT record_id, translate(to_base64(encode(payload)), '+/', '-_') AS data_b64,
       doc ->> 'timestamp_ms' AS timestamp_ms
FROM tracked_tweets
