-- uses: parsed_lines
WITH repairs AS (
    SELECT entity, ts, frequency, load_id AS repaired_by
    FROM parsed_lines WHERE channel = 'recovery' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, ts ORDER BY load_id DESC, frequency DESC) = 1
)
SELECT entity, ts::TIMESTAMP AS ts, frequency, 'stored' AS origin
FROM entity_series ANTI JOIN repairs USING (entity, ts)
UNION ALL
SELECT entity, ts, line.frequency, 'live'
FROM parsed_lines line LEFT JOIN repairs USING (entity, ts)
WHERE channel = 'live' AND ts IS NOT NULL AND (repaired_by IS NULL OR load_id >= repaired_by)
UNION ALL
SELECT entity, ts, frequency, 'recovery' FROM repairs
