-- uses: occurrences tracked_tweets
WITH uses AS (
    SELECT DISTINCT record_id, entity,
           record_id IN (SELECT record_id FROM tracked_tweets) AS is_tracked
    FROM occurrences WHERE source = 'topic'
)
SELECT entity, count(*) FILTER (NOT is_tracked) AS gained_tweets, avg(is_tracked::INT) AS relevance
FROM uses GROUP BY entity HAVING gained_tweets > 0
