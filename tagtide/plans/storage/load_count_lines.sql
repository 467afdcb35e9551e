-- uses: parsed_lines
SELECT line_id, status, entity, ts, frequency FROM parsed_lines
