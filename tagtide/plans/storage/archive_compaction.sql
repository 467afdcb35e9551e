SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM tweet_archive
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY (created_at IS NULL)::INT + (author_name IS NULL)::INT + (is_reply IS NULL)::INT
             + (is_retweet IS NULL)::INT + (tweet_text IS NULL)::INT + (tweet_json IS NULL)::INT,
             created_at NULLS LAST, author_name NULLS LAST, is_reply NULLS LAST,
             is_retweet NULLS LAST, tweet_text NULLS LAST, tweet_json NULLS LAST) = 1
