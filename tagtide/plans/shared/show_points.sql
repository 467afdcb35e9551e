SELECT * FROM entity_series WHERE ts > '2024-10-19 22:00:00Z' AND ts <= '2024-10-20 06:00:00Z'
