WITH split AS (
    SELECT *, string_split(line, ',') AS fields, left(fields[1], -5) AS clock FROM count_lines
), typed AS (
    SELECT *,
           CASE WHEN len(fields) = 3
                 AND strftime(try_cast(clock AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = clock
                THEN clock::TIMESTAMP END AS ts,
           CASE WHEN regexp_full_match(fields[3], ' *[+-]?[0-9]+ *')
                THEN try_cast(fields[3] AS BIGINT) END AS amount
    FROM split
)
SELECT line_id, load_id, channel,
       CASE WHEN len(fields) IS DISTINCT FROM 3 THEN 'bad_fields' WHEN ts IS NULL THEN 'bad_time'
            WHEN amount IS NULL THEN 'zeroed' ELSE 'ok' END AS status,
       CASE WHEN ts IS NOT NULL THEN fields[2] END AS entity,
       ts,
       CASE WHEN ts IS NOT NULL THEN coalesce(amount, 0) END AS frequency
FROM typed
