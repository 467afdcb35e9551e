-- uses: first_deliveries
WITH records AS (
    SELECT epoch_ms(epoch_us(arrived_at) // 600000000 * 600000) AS bucket_start,
           epoch_us(arrived_at) // 1000 - ms AS delay,
           record_id IN (SELECT record_id FROM first_deliveries) AS is_first
    FROM parsed_documents WHERE source = 'topic'
)
SELECT bucket_start, count(*) AS records, count(*) - count(delay) AS rejected,
       count(delay) FILTER (NOT is_first) AS repeated, count(*) FILTER (delay > 60000) AS late,
       max(delay) AS max_delay_ms
FROM records GROUP BY bucket_start
