-- uses: occurrences
WITH judged AS (
    SELECT wait_seconds,
           len([step FOR step IN range(1, 61)
                IF epoch_us(arrived_at) >= ((ms // 10000 + step) * 10 + wait_seconds) * 1000000])
           AS missed
    FROM occurrences, unnest([0, 5, 10, 30, 60, 120, 300, 600, 1800, 3600]) waits(wait_seconds)
    WHERE source = 'topic'
)
SELECT wait_seconds, count(*) AS occurrences, count(*) FILTER (missed > 0) AS late,
       count(*) FILTER (missed = 60) AS lost, avg(missed) / 60 AS missed_share
FROM judged GROUP BY wait_seconds
