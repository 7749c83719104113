-- The features of each history row, by name.
SELECT game_id, obs_date, map_from_entries(list((feature, value))) AS inputs FROM history_values GROUP BY ALL
