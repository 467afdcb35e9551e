-- uses: tweets
WITH track AS (
    SELECT any_value(string_split(lower(terms), ',')) AS terms
    FROM term_lists WHERE list_name = 'track'
)
SELECT tweets.* FROM tweets, track
WHERE source = 'topic' AND (terms IS NULL OR list_has_any(entities, terms))
