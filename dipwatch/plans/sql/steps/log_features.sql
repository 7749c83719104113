-- The logarithms of the history's volumes and market caps.
SELECT game_id, obs_date, log_volume, log_market_cap FROM history_features
