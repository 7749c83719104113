-- Each ticker's filled prices, returns and volatility.
WITH returns AS (
    SELECT *, (close_price / nullif(lag(close_price) OVER (PARTITION BY ticker ORDER BY date), 0) - 1) * 100
              AS daily_return
    FROM forward_fill
)
SELECT *, CASE WHEN count(daily_return) OVER week = 7 THEN stddev_samp(daily_return) OVER week END AS volatility_7d
FROM returns
WINDOW week AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING)
