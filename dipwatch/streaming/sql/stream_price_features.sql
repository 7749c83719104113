-- Each ticker's last weekday with the moving average of all its returns.
SELECT ticker, max(date) AS date, coalesce(last(close_price ORDER BY date), 0) AS close_price,
       coalesce(last(volume ORDER BY date), 0) AS volume, coalesce(last(daily_return ORDER BY date), 0) AS daily_return,
       coalesce(last(volatility_7d ORDER BY date), 0) AS volatility_7d,
       list_reduce(list(coalesce(daily_return, 0) ORDER BY date), lambda average, x: average * 2 / 3 + x / 3)
           AS ema_5_return
FROM finance_backfill GROUP BY ticker
