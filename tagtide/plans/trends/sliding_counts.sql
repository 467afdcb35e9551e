-- uses: window_counts
SELECT window_end, entity, cnt FROM window_counts WHERE source = 'archive'
