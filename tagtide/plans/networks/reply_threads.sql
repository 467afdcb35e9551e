-- uses: tweets
WITH RECURSIVE links AS MATERIALIZED (
    SELECT tweet_id, min(answered) FILTER (answered > 0 AND answered < tweet_id) AS parent
    FROM (SELECT tweet_id, (doc ->> 'in_reply_to_status_id')::BIGINT AS answered
          FROM tweets WHERE source = 'archive' AND tweet_id IS NOT NULL)
    GROUP BY tweet_id
), climbs AS (
    SELECT tweet_id, tweet_id AS ancestor, 0 AS depth FROM links
    UNION ALL
    SELECT climbs.tweet_id, parent, depth + 1
    FROM climbs JOIN links ON ancestor = links.tweet_id WHERE parent IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size
FROM (SELECT tweet_id, arg_max(ancestor, depth) AS root_id, max(depth) AS depth
      FROM climbs GROUP BY tweet_id)
