-- uses: parsed_lines
WITH incoming AS (
    SELECT entity, ts, frequency FROM parsed_lines WHERE channel = 'recovery' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, ts ORDER BY load_id DESC, frequency DESC) = 1
), points AS (
    SELECT *, false AS repaired FROM entity_series
    UNION ALL SELECT *, true FROM entity_series ANTI JOIN incoming USING (entity, ts)
    UNION ALL SELECT *, true FROM incoming
), fragments AS (
    SELECT repaired, entity,
           make_timestamp((epoch_us(ts) + 3599999999) // 3600000000 * 3600000000) AS hour_end,
           count(*) AS point_count, try_cast(sum(frequency) AS BIGINT) AS count_sum,
           list({'ts': ts::TIMESTAMP, 'count': frequency} ORDER BY ts, frequency) AS items
    FROM points GROUP BY ALL
)
SELECT entity, hour_end,
       CASE WHEN earlier.items IS NULL THEN 'new' WHEN earlier.items = later.items THEN 'kept'
            ELSE 'changed' END AS status,
       later.point_count, later.count_sum,
       to_json(list_transform(later.items, lambda item:
           {'time': strftime(item.ts, '%Y-%m-%dT%H:%M:%S.%gZ'), 'count': item.count}
       ))::VARCHAR AS body
FROM (FROM fragments WHERE repaired) later
LEFT JOIN (FROM fragments WHERE NOT repaired) earlier USING (entity, hour_end)
