-- The aggregates of a review summary.
count(*) AS total_votes,
count(*) FILTER (voted_up) AS positive_votes,
count(*) FILTER (NOT voted_up) AS negative_votes,
count(*) FILTER (NOT voted_up) / count(*) AS negative_ratio,
count(*) FILTER (voted_up) / count(*) AS positive_ratio
