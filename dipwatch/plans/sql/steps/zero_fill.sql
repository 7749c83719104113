-- The run's prices with 0 for unknown values.
SELECT ticker, date, has_bar, coalesce(close_price, 0) AS close_price, coalesce(volume, 0) AS volume,
       coalesce(daily_return, 0) AS daily_return, coalesce(volatility_7d, 0) AS volatility_7d
FROM lookback_trim
