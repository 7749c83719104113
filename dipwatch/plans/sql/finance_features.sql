-- The run's prices for each entity with a company.
SELECT entity_id, date, close_price, volume, company, DATE '2024-03-04' AS window_start, daily_return, volatility_7d
FROM clean_entities JOIN zero_fill USING (ticker)
WHERE company IS NOT NULL
