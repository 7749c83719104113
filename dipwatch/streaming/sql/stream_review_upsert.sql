-- Each game's score over the latest landing of each review.
WITH standing AS (
    SELECT *, count(DISTINCT voted_up) OVER (PARTITION BY review_id) = 2 AS has_changed
    FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC) = 1
)
SELECT entity_id, count(*) AS n_reviews, count(*) FILTER (NOT voted_up) AS n_negative,
       n_negative / n_reviews AS negative_ratio, count(*) FILTER (has_changed) AS n_changed
FROM standing WHERE lang IN ('english', 'korean') AND playtime >= 60 AND voted_up IS NOT NULL
GROUP BY entity_id
