-- uses: window_counts
SELECT window_end, entity, cnt FROM window_counts
WHERE source = 'archive' AND window_end >= '2024-10-19 22:45:00'
