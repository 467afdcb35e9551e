-- uses: archivable_rows
WITH acceptable AS (
    SELECT pull_id, entry_pos,
           id NOT IN (SELECT id FROM tweet_archive)
           AND row_number() OVER (PARTITION BY id ORDER BY pull_id, entry_pos) = 1 AS is_new
    FROM archivable_rows WHERE source = 'pull'
)
SELECT pull_id, count(entry_pos) AS messages, count(is_new) AS accepted,
       count(*) FILTER (is_new) AS added, if(messages = accepted, 'OK', '!!') AS status
FROM pull_responses
LEFT JOIN (SELECT pull_id, entry_pos FROM decoded_messages) USING (pull_id)
LEFT JOIN acceptable USING (pull_id, entry_pos)
WHERE len(received) > 0 GROUP BY pull_id
