-- The seven derived features, over a window named past.
CASE WHEN volume >= 0 THEN ln(1 + volume::DOUBLE) END AS log_volume,
ln(1 + market_cap) AS log_market_cap,
list_reduce(list(daily_return) OVER past, lambda average, x: average * 2 / 3 + x / 3) AS ema_5_return,
list_reduce(list(negative_pct) OVER past, lambda average, x: average / 2 + x / 2) AS ema_3_neg,
negative_pct * log_volume AS panic_signal,
crisis_index_scaled * log_volume AS crisis_volume_ratio,
coalesce(negative_pct / nullif(lag(negative_pct) OVER past, 0) - 1, 0) AS neg_ratio_pct_chg
