-- The number of patches per entity and local day.
SELECT entity_id, local_date AS date, count(*) AS n_patches FROM typed_patches WHERE local_date IS NOT NULL GROUP BY ALL
