-- Every base64 message of the data set with its `payload`, which is null if it is undecodable.
WITH pulled AS (
    SELECT pull_id, generate_subscripts(received, 1) AS entry_pos, unnest(received) AS entry
    FROM pull_responses
), messages AS (
    SELECT 'envelope' AS source, * FROM tweet_envelopes
    UNION ALL BY NAME
    SELECT 'pull' AS source, pull_id, entry_pos, entry.message.data_b64 AS data_b64
    FROM pulled WHERE entry.message IS NOT NULL
    UNION ALL BY NAME
    SELECT 'push' AS source, push_id, received_at,
           try(json_extract_string(rtrim(url_decode(body), '='), '$.message.data')) AS data_b64
    FROM top_pushes
), unpadded AS (
    SELECT *, rtrim(translate(regexp_replace(data_b64, '\s', '', 'g'), '-_', '+/'), '=') AS digits
    FROM messages
)
SELECT * EXCLUDE (digits),
       try(decode(from_base64(digits || repeat('=', (4 - length(digits) % 4) % 4)))) AS payload
FROM unpadded
