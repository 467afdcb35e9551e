-- uses: parsed_documents parsed_lines
WITH statuses AS (
    SELECT source,
           CASE WHEN payload IS NULL AND source IN ('envelope', 'pull') THEN 'undecodable'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN ms IS NULL THEN 'no_time'
                WHEN source = 'envelope'
                 AND NOT regexp_full_match(coalesce(attrs.timestamp_ms, ''), '[0-9]{1,13}')
                THEN 'no_time_attribute'
                WHEN source = 'pull' AND tweet_id IS NULL THEN 'no_id'
                WHEN source = 'pull' AND text IS NULL THEN 'no_text'
                ELSE 'ok' END AS status
    FROM parsed_documents WHERE source != 'push'
    UNION ALL SELECT 'count_line', status FROM parsed_lines
)
SELECT source, status, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM statuses GROUP BY source, status
