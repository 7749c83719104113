-- The master table of the entities that have every source and a valid market cap.
SELECT entity_id, date, f.company, close_price, volume, window_start, daily_return, volatility_7d,
       negative_pct, trend_value, hotfix_count, c.crisis_index, crisis_index_scaled, market_cap
FROM finance_features f JOIN crisis_index c USING (entity_id, date) JOIN clean_entities USING (entity_id)
WHERE market_cap IS NOT NULL
  AND entity_id IN (SELECT entity_id FROM review_sentiment)
  AND entity_id IN (SELECT entity_id FROM trend_summary)
