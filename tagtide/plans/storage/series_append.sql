-- uses: parsed_lines
SELECT entity, ts, frequency FROM entity_series
UNION ALL SELECT entity, ts, frequency FROM parsed_lines WHERE channel = 'live' AND ts IS NOT NULL
