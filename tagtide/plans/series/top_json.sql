-- uses: valid_boards
WITH preferred AS (
    SELECT *, row_number() OVER (ORDER BY board_time DESC, received_at, push_id) AS preference
    FROM valid_boards
), standing AS (
    SELECT push_id, min(preference) OVER (ORDER BY received_at, push_id) AS preference
    FROM top_pushes LEFT JOIN preferred USING (push_id, received_at)
), served AS (
    SELECT standing.push_id, board_time, coalesce([entry.entity FOR entry IN entries], []) AS names
    FROM standing LEFT JOIN preferred USING (preference)
)
SELECT push_id, board_time, names[1] AS leader, len(names)::INT AS entity_count,
       if(len(names) = 0, '{"entities":[]}',
          to_json({'entities': names, 'time': strftime(board_time, '%Y-%m-%dT%H:%M:%S.%gZ')})
       )::VARCHAR AS body
FROM served
