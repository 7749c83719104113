-- Three runs' finance rows, each entity and day from the latest run that has it.
WITH runs AS (
    SELECT unnest([DATE '2024-03-26', DATE '2024-03-29', DATE '2024-04-03']) AS run_date
), bars AS (
    SELECT run_date, ticker, bar_date AS date, if(isfinite(close_price), close_price, NULL) AS close_price, volume
    FROM runs JOIN price_bars ON fetched_at::DATE <= run_date AND bar_date BETWEEN run_date - 40 AND run_date - 1
    QUALIFY row_number() OVER (PARTITION BY run_date, ticker, bar_date ORDER BY fetched_at DESC) = 1
), days AS (
    SELECT run_date, ticker, run_date - unnest(range(41))::INT AS date FROM bars GROUP BY run_date, ticker
), filled AS (
    SELECT run_date, ticker, date, last_value(close_price IGNORE NULLS) OVER past AS close_price,
           last_value(volume IGNORE NULLS) OVER past AS volume
    FROM days LEFT JOIN bars USING (run_date, ticker, date)
    WHERE isodow(date) < 6
    WINDOW past AS (PARTITION BY run_date, ticker ORDER BY date)
), returns AS (
    SELECT *, (close_price / nullif(lag(close_price) OVER (PARTITION BY run_date, ticker ORDER BY date), 0) - 1) * 100
              AS daily_return
    FROM filled
), series AS (
    SELECT *, CASE WHEN count(daily_return) OVER week = 7 THEN stddev_samp(daily_return) OVER week END AS volatility_7d
    FROM returns
    WINDOW week AS (PARTITION BY run_date, ticker ORDER BY date ROWS 6 PRECEDING)
)
SELECT entity_id, date, coalesce(close_price, 0) AS close_price, coalesce(volume, 0) AS volume, company,
       run_date - 30 AS window_start, coalesce(daily_return, 0) AS daily_return,
       coalesce(volatility_7d, 0) AS volatility_7d, run_date
FROM series JOIN clean_entities USING (ticker)
WHERE company IS NOT NULL AND date >= run_date - 30
QUALIFY run_date = max(run_date) OVER (PARTITION BY entity_id, date)
