-- The history's signals in standard deviations.
SELECT game_id, obs_date, (negative_pct - mean_neg) / sd_neg AS z_neg, (trend_value - mean_trend) / sd_trend AS z_trend
FROM calibrating_history JOIN crisis_index_fit ON true
