-- uses: show_points
WITH levels AS (
    SELECT entity, max(frequency) AS level,
           (epoch_us(ts) - epoch_us(TIMESTAMP '2024-10-19 22:00:00') - 1) // 600000000 AS period
    FROM show_points GROUP BY ALL
), profiles AS (
    SELECT entity, period, coalesce(level, 0) AS level
    FROM (SELECT DISTINCT entity FROM levels) CROSS JOIN range(48) periods(period)
    LEFT JOIN levels USING (entity, period)
)
SELECT a.entity AS anchor, b.entity,
       CASE WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level)
            THEN round(corr(a.level, b.level), 9) END AS correlation
FROM profiles a JOIN profiles b ON a.period = b.period AND a.entity != b.entity
WHERE a.entity IN (SELECT entity FROM entity_groups WHERE group_name = 'top')
GROUP BY ALL
