-- uses: decoded_messages
-- Every document that should be a tweet, from any `source`. `ms` is null unless it is a valid one.
WITH payloads AS (
    SELECT 'archive' AS source, *, tweet_json AS payload, nullif(lower(author_name), '') AS author
    FROM tweet_archive
    UNION ALL BY NAME SELECT 'topic' AS source, * FROM tweet_topic
    UNION ALL BY NAME SELECT * FROM decoded_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS doc
    FROM payloads
), fields AS (
    SELECT *,
           CASE WHEN regexp_full_match(doc ->> 'timestamp_ms', '[0-9]{1,13}')
                THEN try_cast(doc ->> 'timestamp_ms' AS BIGINT) END AS ms,
           (doc ->> 'id')::BIGINT AS tweet_id,
           doc ->> 'text' AS text,
           (doc ->> '$.retweeted_status.id')::BIGINT AS original_id,
           ['#' || lower(name) FOR name IN (doc ->> '$.entities.hashtags[*].text')
            IF name IS NOT NULL] AS hashtags,
           ['@' || lower(name) FOR name IN (doc ->> '$.entities.user_mentions[*].screen_name')
            IF name IS NOT NULL] AS mentions,
           ['#' || lower(name) FOR name IN (doc ->> '$.quoted_status.entities.hashtags[*].text')
            IF name IS NOT NULL]
           || ['@' || lower(name)
               FOR name IN (doc ->> '$.quoted_status.entities.user_mentions[*].screen_name')
               IF name IS NOT NULL] AS quoted
    FROM objects
)
SELECT *, epoch_ms(ms) AS ts, hashtags || mentions || quoted AS entities FROM fields
