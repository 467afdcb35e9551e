-- uses: loaded_series
SELECT entity, make_timestamp((epoch_us(ts) + 3599999999) // 3600000000 * 3600000000) AS hour_end,
       count(*) AS point_count, try_cast(sum(frequency) AS BIGINT) AS count_sum,
       to_json(list({'time': strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ'), 'count': frequency}
                    ORDER BY ts, frequency))::VARCHAR AS body
FROM loaded_series GROUP BY ALL
