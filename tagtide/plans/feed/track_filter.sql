-- uses: tracked_tweets
SELECT record_id, ts, tweet_id FROM tracked_tweets
