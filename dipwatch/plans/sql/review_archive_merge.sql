-- The newest version of each review in the archive or on a page.
WITH versions AS (
    SELECT * RENAME (landed_at AS seen_at) FROM reviews
    UNION ALL BY NAME
    SELECT i.*, fetched_at AS seen_at FROM review_pages_ingest i JOIN review_pages USING (page_id)
    WHERE review_id IS NOT NULL
)
SELECT review_id, entity_id, author_id, lang, timestamp_created, playtime, voted_up, seen_at,
       CASE WHEN review_id NOT IN (SELECT review_id FROM reviews) THEN 'inserted'
            WHEN page_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seen_at DESC, page_id DESC NULLS LAST, item_no DESC) = 1
