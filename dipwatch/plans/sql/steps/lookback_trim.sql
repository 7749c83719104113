-- Each ticker's prices on the run's days, computed with the warm-up.
WITH bars AS (
    SELECT * FROM newest_bars WHERE bar_date BETWEEN DATE '2024-02-23' AND DATE '2024-04-02'
), days AS (
    SELECT ticker, unnest(generate_series(DATE '2024-02-23', DATE '2024-04-03', INTERVAL 1 DAY))::DATE AS date
    FROM bars GROUP BY ticker
), filled AS (
    SELECT days.ticker, date, bars.ticker IS NOT NULL AS has_bar,
           last_value(if(isfinite(close_price), close_price, NULL) IGNORE NULLS) OVER past AS close_price,
           last_value(volume IGNORE NULLS) OVER past AS volume
    FROM days LEFT JOIN bars ON bars.ticker = days.ticker AND bar_date = date
    WHERE isodow(date) < 6
    WINDOW past AS (PARTITION BY days.ticker ORDER BY date)
), returns AS (
    SELECT *, (close_price / nullif(lag(close_price) OVER (PARTITION BY ticker ORDER BY date), 0) - 1) * 100
              AS daily_return
    FROM filled
)
SELECT *, CASE WHEN count(daily_return) OVER week = 7 THEN stddev_samp(daily_return) OVER week END AS volatility_7d
FROM returns
WINDOW week AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING)
QUALIFY date >= DATE '2024-03-04'
