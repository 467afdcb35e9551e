-- uses: show_points
SELECT entity, ts, frequency FROM show_points
