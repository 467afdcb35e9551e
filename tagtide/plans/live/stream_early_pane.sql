-- uses: windowed_occurrences
WITH timed AS (
    SELECT window_end, entity, epoch_us(arrived_at) AS arrival,
           min(arrival) OVER (PARTITION BY window_end, entity) + 60000000 AS due
    FROM windowed_occurrences WHERE source = 'topic'
)
SELECT window_end, entity, count(*) AS cnt, make_timestamp(due) AS fired_at
FROM timed WHERE arrival < due GROUP BY ALL
