-- The sliding 24-hour windows with at least ten votes, at least half of them negative.
WITH windowed AS (
    SELECT entity_id, voted_up,
           (floor(timestamp_created / 21600)::BIGINT - unnest([0, 1, 2, 3])) * 21600 AS window_start
    FROM dated_reviews WHERE qualifies AND timestamp_created BETWEEN -62135596800 AND 253402300799
)
SELECT entity_id, window_start, count(*) AS total_votes, count(*) FILTER (NOT voted_up) AS negative_votes,
       negative_votes / total_votes AS negative_ratio
FROM windowed GROUP BY entity_id, window_start HAVING total_votes >= 10 AND negative_ratio >= 0.5
