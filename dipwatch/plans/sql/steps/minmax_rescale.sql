-- The history's crisis index before and after scaling.
SELECT game_id, obs_date, $raw_index AS crisis_index, $scaled_index AS crisis_index_scaled
FROM calibrating_history JOIN crisis_index_fit ON true
