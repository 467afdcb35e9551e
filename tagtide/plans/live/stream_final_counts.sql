-- uses: window_counts
SELECT concat_ws(',', strftime(window_end, '%Y-%m-%dT%H:%M:%S.%gZ'), entity, cnt) AS line
FROM window_counts WHERE source = 'envelope'
