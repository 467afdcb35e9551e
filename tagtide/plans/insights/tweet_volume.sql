WITH dated AS (
    SELECT *, date_trunc('minute', created_at) AS minute_start,
           nullif(lower(author_name), '') AS author,
           min(minute_start) OVER (PARTITION BY author) AS first_minute
    FROM tweet_archive WHERE created_at IS NOT NULL
)
SELECT minute_start, count(DISTINCT id) AS tweets,
       count(DISTINCT id) FILTER (is_reply) AS replies,
       count(DISTINCT id) FILTER (is_retweet) AS retweets,
       count(DISTINCT author) AS authors,
       count(DISTINCT author) FILTER (minute_start = first_minute) AS new_authors
FROM dated GROUP BY minute_start
