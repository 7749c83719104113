-- Each file name with the number of entities that share it.
SELECT *, count(*) OVER (PARTITION BY kind, slug) AS n_entities, n_entities > 1 AS collides FROM entity_slug
