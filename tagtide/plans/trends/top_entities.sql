-- uses: ranked_counts
SELECT window_end, rank, entity, cnt FROM ranked_counts WHERE source = 'archive'
