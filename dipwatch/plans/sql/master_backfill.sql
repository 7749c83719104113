-- The master table over all days, filled only forward.
WITH filled AS (
    SELECT e.*, coalesce(last_value(100 * negative_ratio IGNORE NULLS) OVER past, 0) AS negative_pct,
           coalesce(last_value(trend_value IGNORE NULLS) OVER past, 0)::DOUBLE AS trend_value,
           coalesce(hotfix_count, 0) AS hotfix_count
    FROM entity_enrich e
    LEFT JOIN review_sentiment_backfill USING (entity_id, date)
    LEFT JOIN daily_trend_peak USING (entity_id, date)
    LEFT JOIN daily_hotfix_count USING (entity_id, date)
    WINDOW past AS (PARTITION BY entity_id ORDER BY date)
)
SELECT entity_id, date, company, close_price, volume, daily_return, volatility_7d, negative_pct, trend_value,
       hotfix_count, $raw_index AS crisis_index, $scaled_index AS crisis_index_scaled, market_cap
FROM filled JOIN crisis_index_fit ON true
