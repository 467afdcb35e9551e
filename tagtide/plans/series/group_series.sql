-- uses: chart_members show_points
SELECT group_name, member_pos, entity, ts, frequency
FROM chart_members LEFT JOIN show_points USING (entity)
