-- Per entity, language and day, the row that was fetched last.
SELECT * FROM feed_rows QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY entity_id, feed, trend_date)
