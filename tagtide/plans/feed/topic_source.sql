SELECT record_id, arrived_at, payload FROM tweet_topic
