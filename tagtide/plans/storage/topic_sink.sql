SELECT NULL::VARCHAR AS message_key,
       encode(concat_ws(',', strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ'), entity, frequency))
       AS message_bytes
FROM entity_series
