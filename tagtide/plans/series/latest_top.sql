-- uses: current_entries
SELECT board_time, rank, entity, cnt FROM current_entries WHERE rank <= 5
