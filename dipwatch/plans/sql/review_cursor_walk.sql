-- Each crawl followed from its first cursor, one page per step.
WITH RECURSIVE answers AS (
    SELECT p.entity_id, crawl_id, request_cursor, p.page_id, next_cursor, len(items) AS n_items,
           CASE WHEN len(items) = 0 THEN 'exhausted'
                WHEN i.timestamp_created < epoch(timezone(zone, TIMESTAMP '2024-03-04')) THEN 'covered' END AS ending
    FROM readable_pages p
    JOIN clean_entities USING (entity_id)
    LEFT JOIN page_items i ON i.page_id = p.page_id AND i.item_no = len(items)
    QUALIFY row_number() OVER (PARTITION BY p.entity_id, crawl_id, request_cursor ORDER BY fetched_at, p.page_id) = 1
), walk AS (
    SELECT DISTINCT entity_id, crawl_id, '*' AS wanted, []::BIGINT[] AS seen, 0::BIGINT AS n_reviews,
                    NULL::TEXT AS outcome
    FROM review_pages JOIN clean_entities USING (entity_id) WHERE zone IS NOT NULL
    UNION ALL
    SELECT w.entity_id, w.crawl_id, next_cursor,
           if(NOT list_contains(seen, page_id), list_append(seen, page_id), seen),
           n_reviews + if(NOT list_contains(seen, page_id), n_items, 0),
           CASE WHEN page_id IS NULL THEN 'broken' WHEN list_contains(seen, page_id) THEN 'loop' ELSE ending END
    FROM walk w
    LEFT JOIN answers a ON (a.entity_id, a.crawl_id) = (w.entity_id, w.crawl_id) AND a.request_cursor = w.wanted
    WHERE outcome IS NULL
)
SELECT entity_id, crawl_id, outcome, len(seen) AS n_pages, n_reviews, seen[-1] AS last_page_id
FROM walk WHERE outcome IS NOT NULL
