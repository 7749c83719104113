-- The calibration of the crisis index on the whole history.
WITH pairs AS (
    SELECT negative_pct, trend_value FROM signal_history WHERE isfinite(negative_pct) AND isfinite(trend_value)
), loadings AS (
    SELECT count(*) AS n_rows, (SELECT count(*) FROM signal_history) - count(*) AS n_rejected, $component FROM pairs
)
SELECT loadings.*, min($raw_index) AS index_min, max($raw_index) AS index_max FROM pairs, loadings GROUP BY ALL
