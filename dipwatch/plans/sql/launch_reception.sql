-- The votes of each game's first four days.
WITH days AS (
    SELECT entity_id, (row_number() OVER (PARTITION BY entity_id ORDER BY date) - 1)::INT AS day_offset, date,
           coalesce(total_votes, 0) AS total_votes, coalesce(negative_votes, 0) AS negative_votes
    FROM launch_window LEFT JOIN daily_review_votes USING (entity_id, date)
)
SELECT *, sum(negative_votes) OVER past / nullif(sum(total_votes) OVER past, 0) AS running_negative_ratio
FROM days
WINDOW past AS (PARTITION BY entity_id ORDER BY date)
QUALIFY sum(total_votes) OVER (PARTITION BY entity_id) > 0
