-- The standing bars that the run reads for each entity.
SELECT entity_id, bar_date AS date, close_price, volume
FROM clean_entities JOIN price_bars_upsert USING (ticker)
WHERE bar_date BETWEEN DATE '2024-02-23' AND DATE '2024-04-02'
