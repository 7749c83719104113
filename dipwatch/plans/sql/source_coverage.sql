-- Which sources each entity has for the run.
WITH flags AS (
    SELECT entity_id, ticker,
           entity_id IN (SELECT entity_id FROM price_bars_scan) AS has_prices,
           entity_id IN (SELECT entity_id FROM review_pages WHERE http_status = 200 AND lang IN ('english', 'korean'))
               AS has_reviews,
           entity_id IN (SELECT entity_id FROM trend_batch_ingest) AS has_trend,
           entity_id IN (SELECT entity_id FROM patches) AS has_patches
    FROM clean_entities
)
SELECT * EXCLUDE (ticker), has_prices AND has_reviews AND has_trend AS is_ready,
       (SELECT max(bar_date) FROM price_bars b WHERE b.ticker = flags.ticker) AS last_bar_date,
       (SELECT max(trend_date) FROM feed_rows t WHERE t.entity_id = flags.entity_id) AS last_trend_date
FROM flags
