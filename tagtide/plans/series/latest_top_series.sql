-- uses: current_entries show_points
SELECT board_time, rank, entity, ts, frequency
FROM current_entries LEFT JOIN show_points USING (entity) WHERE rank <= 5
