-- The history rows whose six measures are finite and at least 0.
SELECT * FROM signal_history
WHERE close_price >= 0 AND volume >= 0 AND negative_pct >= 0 AND trend_value >= 0 AND hotfix_count >= 0
  AND market_cap >= 0
  AND isfinite(close_price) AND isfinite(negative_pct) AND isfinite(trend_value) AND isfinite(market_cap)
