-- The distinct rows of both search feeds; cells keeps nulls and readings has 0 for them.
SELECT *, list_transform(cells, lambda cell: coalesce(cell, 0)) AS readings
FROM (
    SELECT entity_id, 'en' AS feed, trend_date, [en_crash, en_bug, en_optimization, en_patch] AS cells,
           is_partial, fetched_at
    FROM trend_en
    UNION
    SELECT entity_id, 'ko', trend_date, [ko_optimization, ko_bug, ko_patch, ko_update], is_partial, fetched_at
    FROM trend_ko
)
