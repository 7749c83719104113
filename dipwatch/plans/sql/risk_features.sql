-- The master table with the seven derived features.
SELECT *, $derived_features FROM master_dataset WINDOW past AS (PARTITION BY entity_id ORDER BY date)
