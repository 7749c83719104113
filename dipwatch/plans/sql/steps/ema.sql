-- The history's moving averages.
SELECT game_id, obs_date, daily_return, ema_5_return, negative_pct, ema_3_neg FROM history_features
