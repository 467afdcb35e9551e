-- uses: tweets
SELECT entity, count(*) AS cnt, max(ts) AS as_of
FROM (SELECT ts, unnest(entities || ['total_tweets']) AS entity FROM tweets WHERE source = 'topic')
GROUP BY entity
