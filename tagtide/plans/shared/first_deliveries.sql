-- uses: tweets
-- The topic's tweets without the later deliveries of an id.
SELECT * FROM tweets WHERE source = 'topic'
QUALIFY tweet_id IS NULL
     OR row_number() OVER (PARTITION BY tweet_id ORDER BY arrived_at, record_id) = 1
