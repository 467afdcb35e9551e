-- uses: parsed_documents
WITH attached AS (
    SELECT *, CASE WHEN regexp_full_match(attrs.timestamp_ms, '[0-9]{1,13}')
                   THEN try_cast(attrs.timestamp_ms AS BIGINT) END AS attached_ms
    FROM parsed_documents WHERE source = 'envelope'
)
SELECT message_id, epoch_ms(attached_ms) AS ts, payload, attached_ms - ms AS drift_ms FROM attached
