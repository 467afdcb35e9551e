-- uses: tweets stop_list
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS tweet, entities,
           regexp_replace(tweet_text, '(#|@|http)[^\t-\r ]*', '', 'g') AS plain
    FROM tweets WHERE source = 'archive'
), named AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS with_entity
    FROM (SELECT DISTINCT tweet, unnest(entities) AS entity FROM texts)
    WHERE entity NOT IN (FROM stop_list)
), worded AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS with_word
    FROM (SELECT DISTINCT tweet, lower(unnest(regexp_extract_all(plain, '[a-zA-Z'']+'))) AS word
          FROM texts)
), scored AS (
    SELECT entity, word, count(*) AS together,
           count(*) * (SELECT count(*) FROM texts) - with_entity * with_word AS score
    FROM named JOIN worded USING (tweet) GROUP BY entity, word, with_entity, with_word
)
SELECT entity, (row_number() OVER (PARTITION BY entity ORDER BY score DESC, word))::INT AS rank,
       word, together
FROM scored WHERE together >= 2 AND score > 0 QUALIFY rank <= 5
