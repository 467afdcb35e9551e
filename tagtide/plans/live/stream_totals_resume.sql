-- uses: tweets
SELECT entity, count(DISTINCT tweet_id) FILTER (source = 'archive') AS archived,
       count(DISTINCT tweet_id) AS tweets
FROM (SELECT source, tweet_id, unnest(entities || ['total_tweets']) AS entity
      FROM tweets WHERE source IN ('archive', 'topic') AND tweet_id IS NOT NULL)
GROUP BY entity
