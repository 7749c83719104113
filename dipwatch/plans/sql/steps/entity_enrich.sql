-- Each entity's whole price series with its company and market cap.
SELECT entity_id, company, market_cap, date, coalesce(close_price, 0) AS close_price, coalesce(volume, 0) AS volume,
       coalesce(daily_return, 0) AS daily_return, coalesce(volatility_7d, 0) AS volatility_7d
FROM clean_entities JOIN finance_backfill USING (ticker)
WHERE company IS NOT NULL AND market_cap IS NOT NULL
