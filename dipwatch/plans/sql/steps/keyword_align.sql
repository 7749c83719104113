-- The lined-up batches with 0 for missing values.
SELECT entity_id, date, coalesce(COLUMNS('^(en|ko)_.*'), 0) FROM trend_batch_join
