-- uses: parsed_lines
WITH incoming AS (
    SELECT entity, ts, frequency FROM parsed_lines WHERE channel = 'recovery' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, ts ORDER BY load_id DESC, frequency DESC) = 1
)
SELECT * FROM entity_series ANTI JOIN incoming USING (entity, ts)
UNION ALL SELECT * FROM incoming
