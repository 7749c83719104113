-- The game-days with at least a thousandth of all negative reviews.
WITH days AS (
    SELECT entity_id, floor(timestamp_created / 86400) AS day, count(*) AS negative_votes,
           (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM reviews WHERE NOT voted_up AND timestamp_created IS NOT NULL GROUP BY entity_id, day
)
SELECT entity_id, DATE '1970-01-01' + day::INT AS date, negative_votes, n_total
FROM days WHERE negative_votes * 1000 >= n_total AND day BETWEEN -719162 AND 2932896
