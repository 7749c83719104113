-- The signals on the run's finance rows.
WITH peaks AS (
    SELECT entity_id, date, max(value)::DOUBLE AS trend_value
    FROM trend_summary WHERE category IN ('bug', 'sentiment_neg') GROUP BY ALL
)
SELECT entity_id, date, 100 * negative_ratio AS negative_pct, trend_value, hotfix_count
FROM finance_features
LEFT JOIN review_sentiment USING (entity_id, date)
LEFT JOIN peaks USING (entity_id, date)
LEFT JOIN daily_hotfix_count USING (entity_id, date)
