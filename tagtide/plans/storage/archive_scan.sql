SELECT * FROM tweet_archive
WHERE created_at > '2024-10-19 22:00:00Z' AND created_at < '2024-10-20 06:00:00Z'
