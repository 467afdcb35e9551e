-- uses: ranked_counts
WITH shown AS (
    SELECT window_end, entity, rank FROM ranked_counts WHERE source = 'archive' AND rank <= 5
), earlier AS (
    SELECT window_end + INTERVAL 10 SECOND AS window_end, entity, rank AS previous_rank FROM shown
)
SELECT window_end, entity,
       CASE WHEN rank IS NULL THEN 'dropped' WHEN previous_rank IS NULL THEN 'entered'
            ELSE 'kept' END AS movement,
       rank, previous_rank
FROM shown FULL JOIN earlier USING (window_end, entity)
WHERE window_end IN (SELECT window_end FROM shown)
