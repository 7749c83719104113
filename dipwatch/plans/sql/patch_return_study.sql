-- The return over the three weekdays from each patch day.
WITH outlook AS (
    SELECT ticker, date AS base_date, close_price AS base_close, min(date) OVER ahead AS next_date,
           (last_value(close_price) OVER ahead / close_price - 1) * 100 AS return_3d,
           (min(close_price) OVER ahead / close_price - 1) * 100 AS worst_return
    FROM finance_backfill
    WINDOW ahead AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
    QUALIFY close_price > 0 AND count(*) OVER ahead = 3
)
SELECT entity_id, date, hotfix_count, base_date, base_close, return_3d, worst_return
FROM daily_hotfix_count JOIN clean_entities USING (entity_id) JOIN outlook USING (ticker)
WHERE base_date < date AND date <= next_date
