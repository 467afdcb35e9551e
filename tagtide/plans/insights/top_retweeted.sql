-- uses: tweets
WITH counted AS (
    SELECT date_trunc('hour', ts) AS hour_start, original_id, count(DISTINCT id) AS retweets
    FROM tweets WHERE source = 'archive' AND original_id IS NOT NULL GROUP BY ALL
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start
                           ORDER BY retweets DESC, original_id))::INT AS rank,
       original_id, retweets,
       (SELECT min(author_name) FROM tweet_archive
        WHERE id = original_id AND author_name != '') AS original_author
FROM counted QUALIFY rank <= 10
