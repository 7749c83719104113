-- The history rows that calibrate the crisis index.
SELECT * FROM signal_history WHERE isfinite(negative_pct) AND isfinite(trend_value)
