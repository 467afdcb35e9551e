-- uses: parsed_documents
WITH records AS (FROM parsed_documents WHERE source = 'topic'), valid AS (
    SELECT record_id, ts, tweet_id, doc ->> '$.user.screen_name' AS author,
           len(hashtags)::INT AS hashtag_count, len(mentions)::INT AS mention_count,
           (doc ->> 'quoted_status') IS NOT NULL AS has_quote
    FROM records WHERE ms IS NOT NULL
)
SELECT record_id,
       CASE WHEN doc IS NULL THEN 'bad_json' WHEN ms IS NULL THEN 'no_time' ELSE 'ok' END AS status,
       valid.* EXCLUDE (record_id)
FROM records LEFT JOIN valid USING (record_id)
