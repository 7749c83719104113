-- The history's products of discontent and trading activity.
SELECT game_id, obs_date, panic_signal, crisis_volume_ratio FROM history_features
