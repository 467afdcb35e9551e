WITH points AS (SELECT entity, ts, max(frequency) AS frequency FROM entity_series GROUP BY ALL)
SELECT entity, epoch_ms((epoch_us(ts) + 299999999) // 300000000 * 300000) AS period_end,
       count(*) AS points, min(frequency) AS min_frequency, max(frequency) AS max_frequency,
       avg(frequency) AS mean_frequency, arg_max(frequency, ts) AS last_frequency
FROM points GROUP BY ALL
