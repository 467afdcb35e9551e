-- uses: ranked_counts
SELECT 'counts' AS branch, window_end AS ts, entity, cnt, NULL::INT AS rank
FROM window_counts WHERE source = 'envelope'
UNION ALL SELECT 'top', window_end, entity, cnt, rank FROM ranked_counts WHERE source = 'envelope'
UNION ALL
SELECT 'totals', max(ts), entity, count(*), NULL
FROM (SELECT ts, unnest(entities || ['total_tweets']) AS entity
      FROM tweets WHERE source = 'envelope')
GROUP BY entity
