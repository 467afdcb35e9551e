SELECT concat_ws(',', strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ'), entity, frequency) AS line
FROM entity_series
