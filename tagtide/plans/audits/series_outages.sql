WITH gaps AS (
    SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end
    FROM (SELECT DISTINCT ts FROM entity_series)
    QUALIFY gap_end > gap_start + INTERVAL 10 SECOND
)
SELECT gap_start, gap_end,
       (epoch_us(gap_end) - 1) // 10000000 - epoch_us(gap_start) // 10000000 AS missing_windows,
       count(DISTINCT id) AS archived_tweets
FROM gaps LEFT JOIN tweet_archive
  ON created_at > gap_start - INTERVAL 600 SECOND AND created_at < gap_end
GROUP BY ALL
