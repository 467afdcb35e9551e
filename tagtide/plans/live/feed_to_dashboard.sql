-- uses: windowed_occurrences tracked_tweets chart_members
WITH series AS (
    SELECT entity, window_end AS ts, count(*) AS frequency
    FROM windowed_occurrences SEMI JOIN tracked_tweets USING (source, record_id)
    WHERE window_end > '2024-10-19 22:00:00' AND window_end <= '2024-10-20 06:00:00'
    GROUP BY entity, window_end
)
SELECT group_name, member_pos, entity, ts, frequency
FROM chart_members LEFT JOIN series USING (entity)
