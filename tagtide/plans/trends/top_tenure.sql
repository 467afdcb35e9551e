-- uses: ranked_counts
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY entity ORDER BY window_end)
              IS DISTINCT FROM window_end - INTERVAL 10 SECOND AS enters
    FROM ranked_counts WHERE source = 'archive'
), numbered AS (
    SELECT *, count_if(enters) OVER (PARTITION BY entity ORDER BY window_end) AS stay FROM marked
)
SELECT entity, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_count, min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM numbered GROUP BY entity, stay
