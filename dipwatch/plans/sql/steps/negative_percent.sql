-- The negative share on target dates in percent.
SELECT entity_id, date, 100 * negative_ratio AS negative_pct FROM review_sentiment_backfill
