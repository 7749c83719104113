-- Each game's hotfixes, grouped while they lie at most 48 hours apart.
WITH gaps AS (
    SELECT entity_id, utc_seconds,
           utc_seconds - lag(utc_seconds) OVER (PARTITION BY entity_id ORDER BY utc_seconds) AS gap
    FROM typed_patches WHERE is_hotfix AND utc_seconds IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 48 * 3600) OVER (PARTITION BY entity_id ORDER BY utc_seconds) AS burst FROM gaps
)
SELECT entity_id, min(utc_seconds) AS first_seconds, max(utc_seconds) AS last_seconds, count(*) AS n_hotfixes
FROM numbered GROUP BY entity_id, burst
