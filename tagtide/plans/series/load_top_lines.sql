-- uses: valid_boards
SELECT push_id, rank, board_time, entity, cnt
FROM (SELECT push_id, board_time, unnest(entries, recursive := true) FROM valid_boards)
