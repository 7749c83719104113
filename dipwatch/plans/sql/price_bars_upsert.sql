-- One bar per ticker and day.
SELECT ticker, bar_date, if(isnan(close_price), NULL, close_price) AS close_price, volume,
       min(fetched_at) OVER (PARTITION BY ticker, bar_date) AS first_fetched_at, fetched_at AS last_fetched_at
FROM price_bars QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC) = 1
