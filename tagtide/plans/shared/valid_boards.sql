-- uses: decoded_messages
WITH split AS (
    SELECT push_id, received_at, string_split(payload, ',') AS fields, left(fields[1], -5) AS clock
    FROM decoded_messages WHERE source = 'push'
), paired AS (
    SELECT *,
           [{'rank': place::INT, 'entity': fields[2 * place],
             'cnt': CASE WHEN regexp_full_match(fields[2 * place + 1], ' *[+-]?[0-9]+ *')
                         THEN try_cast(fields[2 * place + 1] AS BIGINT) END}
            FOR place IN range(1, (len(fields) + 1) // 2)] AS entries
    FROM split
)
SELECT push_id, received_at, try_cast(clock AS TIMESTAMP) AS board_time, entries
FROM paired
WHERE strftime(board_time, '%Y-%m-%dT%H:%M:%S') = clock
  AND len([entry FOR entry IN entries IF entry.cnt IS NULL]) = 0
