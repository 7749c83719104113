-- The latest download of each ticker and day.
SELECT * FROM price_bars QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC) = 1
