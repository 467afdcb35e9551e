-- uses: first_deliveries
SELECT original.tweet_id, original.ts, count(*) AS retweets,
       min(retweet.ms - original.ms) AS first_delay_ms
FROM first_deliveries original JOIN first_deliveries retweet
  ON retweet.original_id = original.tweet_id AND retweet.ms - original.ms BETWEEN 0 AND 600000
WHERE retweet.tweet_id IS NOT NULL
GROUP BY ALL
