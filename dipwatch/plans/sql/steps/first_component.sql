-- The history's unscaled crisis index.
SELECT game_id, obs_date, crisis_index FROM minmax_rescale
