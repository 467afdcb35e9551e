-- uses: windowed_occurrences first_deliveries
SELECT window_end, entity, count(*) AS cnt
FROM windowed_occurrences SEMI JOIN first_deliveries USING (source, record_id) GROUP BY ALL
