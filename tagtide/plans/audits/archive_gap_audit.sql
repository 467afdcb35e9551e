-- uses: archivable_rows
WITH ids AS (
    SELECT id, min(created_at) AS ts, id NOT IN (SELECT id FROM tweet_archive) AS is_missing
    FROM archivable_rows WHERE source = 'topic' GROUP BY id
)
SELECT epoch_ms(epoch_ms(ts) // 600000 * 600000) AS bucket_start, count(*) AS tweets,
       count(*) FILTER (is_missing) AS missing, min(id) FILTER (is_missing) AS first_missing_id
FROM ids GROUP BY ALL
