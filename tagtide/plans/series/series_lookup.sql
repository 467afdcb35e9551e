-- uses: requested_points
SELECT request_id, status, entity, ts, frequency FROM requested_points
