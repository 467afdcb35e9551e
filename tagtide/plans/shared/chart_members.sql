SELECT * FROM entity_groups WHERE left(entity, 1) IN ('#', '@')
