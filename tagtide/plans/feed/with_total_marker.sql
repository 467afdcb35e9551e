-- uses: occurrences
SELECT record_id, ts, entity FROM occurrences WHERE source = 'topic'
UNION ALL SELECT record_id, ts, 'total_tweets' FROM tweets WHERE source = 'topic'
