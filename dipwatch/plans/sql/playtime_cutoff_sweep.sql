-- Each entity's negative share under five playtime rules.
SELECT entity_id, min_minutes, count(*) FILTER (playtime >= min_minutes) AS total_votes,
       count(*) FILTER (playtime >= min_minutes AND NOT voted_up) AS negative_votes,
       negative_votes / nullif(total_votes, 0) AS negative_ratio
FROM (SELECT *, unnest([0, 30, 60, 120, 600]) AS min_minutes FROM reviews)
WHERE lang IN ('english', 'korean') AND playtime IS NOT NULL AND voted_up IS NOT NULL
GROUP BY entity_id, min_minutes
