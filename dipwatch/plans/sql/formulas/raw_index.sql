-- The crisis index of a pair of signals.
(load_neg * (negative_pct - mean_neg) / sd_neg + load_trend * (trend_value - mean_trend) / sd_trend)
