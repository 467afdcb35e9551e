-- uses: current_entries
SELECT push_id, board_time, rank, entity, cnt FROM current_entries
