-- The names of each entity's files.
SELECT * FROM (
    SELECT entity_id, 'company' AS kind, replace(company, ' ', '') AS slug FROM clean_entities
    UNION ALL
    SELECT entity_id, 'brand', replace(en_brand, ' ', '') FROM clean_entities
    UNION ALL
    SELECT entity_id, 'patch_log',
           regexp_replace(regexp_replace(en_brand, '[\\/*?"<>|]', '', 'g'), '[' || $spaces || ']+', '_', 'g')
    FROM clean_entities
)
WHERE slug IS NOT NULL
