-- uses: ranked_counts
-- Boards travel as unquoted lines, so a comma in a name changes or spoils a board.
WITH lines AS (
    SELECT window_end AS board_time,
           string_split(string_agg(entity || ',' || cnt, ',' ORDER BY rank), ',') AS fields
    FROM ranked_counts WHERE source = 'envelope' GROUP BY window_end
), boards AS (
    SELECT board_time, [fields[2 * pair + 1] FOR pair IN range(len(fields) // 2)] AS entities
    FROM lines
    WHERE list_bool_and([regexp_full_match(fields[2 * pair + 2], '[0-9]+')
                         FOR pair IN range(len(fields) // 2)])
)
SELECT board_time, array_to_string(entities, ',') AS names,
       to_json({'entities': entities,
                'time': strftime(board_time, '%Y-%m-%dT%H:%M:%S.%gZ')})::VARCHAR AS body,
       board_time = max(board_time) OVER () AS is_current
FROM boards
