-- Patches and hotfixes per entity and day as written.
SELECT entity_id, utc_date AS date, count(*) AS n_patches, count(*) FILTER (is_hotfix) AS hotfix_count
FROM typed_patches WHERE utc_date IS NOT NULL GROUP BY ALL
