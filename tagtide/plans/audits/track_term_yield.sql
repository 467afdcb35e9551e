-- uses: occurrences listed_terms
WITH terms AS (
    SELECT term FROM listed_terms WHERE list_name = 'track' AND term != ''
), matches AS (
    SELECT *, count(*) OVER (PARTITION BY record_id) AS matched
    FROM (SELECT DISTINCT record_id, term FROM occurrences JOIN terms ON entity = term
          WHERE source = 'topic')
)
SELECT term, count(record_id) AS tweets, count(*) FILTER (matched = 1) AS sole_tweets
FROM terms LEFT JOIN matches USING (term) GROUP BY term
