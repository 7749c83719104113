-- Weekday bars with the last close and volume carried over gaps.
SELECT ticker, date, has_bar,
       last_value(close_price IGNORE NULLS) OVER past AS close_price,
       last_value(volume IGNORE NULLS) OVER past AS volume
FROM calendar_align
WINDOW past AS (PARTITION BY ticker ORDER BY date)
