-- uses: tweets
SELECT record_id, ts, unnest(hashtags) AS entity FROM tweets WHERE source = 'topic'
