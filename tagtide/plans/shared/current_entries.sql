-- uses: valid_boards
SELECT push_id, board_time, unnest(entries, recursive := true)
FROM (FROM valid_boards ORDER BY board_time DESC, received_at, push_id LIMIT 1)
