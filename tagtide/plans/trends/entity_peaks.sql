-- uses: window_counts
WITH peaks AS (
    SELECT entity, window_end AS peak_window_end, cnt AS peak_cnt
    FROM window_counts WHERE source = 'archive'
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY cnt DESC, window_end) = 1
), lifetimes AS (
    SELECT entity, count(*) AS total, min(ts) AS first_seen, max(ts) AS last_seen
    FROM occurrences WHERE source = 'archive' GROUP BY entity
)
SELECT * FROM peaks JOIN lifetimes USING (entity)
