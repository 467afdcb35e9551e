-- uses: tweets
SELECT record_id, ts, unnest(mentions) AS entity FROM tweets WHERE source = 'topic'
