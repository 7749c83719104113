-- What each page gave.
WITH kept AS (SELECT page_id, count(*) AS n_kept FROM review_pages_ingest GROUP BY page_id)
SELECT page_id, p.entity_id,
       CASE WHEN p.http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN items IS NULL THEN 'malformed'
            WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(n_kept, 0)::INT AS n_reviews, (coalesce(len(items), 0) - coalesce(n_kept, 0))::INT AS n_dropped
FROM review_pages p LEFT JOIN readable_pages USING (page_id) LEFT JOIN kept USING (page_id)
