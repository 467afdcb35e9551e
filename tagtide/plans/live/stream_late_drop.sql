-- uses: windowed_occurrences
WITH batches AS (
    SELECT epoch_us(arrived_at) // 3600000000 AS hour, max(ts) AS latest
    FROM tweets WHERE source = 'topic' GROUP BY hour
), watermarks AS (
    SELECT hour, (SELECT max(latest) FROM batches WHERE hour < batch.hour) AS watermark
    FROM batches batch
)
SELECT window_end, entity, count(*) AS cnt
FROM windowed_occurrences JOIN watermarks ON hour = epoch_us(arrived_at) // 3600000000
WHERE source = 'topic' AND (watermark IS NULL OR window_end > watermark)
GROUP BY ALL
