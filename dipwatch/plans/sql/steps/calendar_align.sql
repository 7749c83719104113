-- Each ticker's bars on the weekdays from its first to its last bar.
WITH days AS (
    SELECT ticker, unnest(generate_series(min(bar_date), max(bar_date), INTERVAL 1 DAY))::DATE AS date
    FROM price_bars GROUP BY ticker
)
SELECT days.ticker, date, b.ticker IS NOT NULL AS has_bar,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price, volume
FROM days LEFT JOIN newest_bars b ON b.ticker = days.ticker AND bar_date = date
WHERE isodow(date) < 6
