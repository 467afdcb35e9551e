-- uses: parsed_documents
-- The valid tweets of every source. That of an envelope has the time of the envelope's attribute.
WITH timed AS (
    SELECT * REPLACE (
        CASE WHEN source != 'envelope' THEN ms
             WHEN regexp_full_match(attrs.timestamp_ms, '[0-9]{1,13}')
             THEN try_cast(attrs.timestamp_ms AS BIGINT) END AS ms)
    FROM parsed_documents WHERE ms IS NOT NULL
)
SELECT * REPLACE (epoch_ms(ms) AS ts) FROM timed WHERE ms IS NOT NULL
