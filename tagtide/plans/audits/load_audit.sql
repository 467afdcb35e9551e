-- uses: parsed_lines
WITH keys AS (
    SELECT DISTINCT channel, load_id, entity, ts FROM parsed_lines
    WHERE channel = 'recovery' AND ts IS NOT NULL
), deletions AS (
    SELECT channel, load_id,
           if(load_id > min(load_id) OVER (PARTITION BY entity, ts), 1, coalesce(copies, 0)) AS n
    FROM keys
    LEFT JOIN (SELECT entity, ts, count(*) AS copies FROM entity_series GROUP BY ALL)
    USING (entity, ts)
), loads AS (
    SELECT channel, load_id, count(*) AS received, count(ts) AS accepted
    FROM parsed_lines GROUP BY ALL
)
SELECT channel, load_id, received, accepted, coalesce(sum(n), 0)::BIGINT AS deleted,
       if(received = accepted, 'OK', '!!') AS status
FROM loads LEFT JOIN deletions USING (channel, load_id) GROUP BY ALL
