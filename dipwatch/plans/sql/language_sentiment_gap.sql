-- Votes and negative shares by language per entity and local month.
SELECT entity_id, date_trunc('month', date)::DATE AS month,
       count(*) FILTER (lang = 'english') AS english_votes, count(*) FILTER (lang = 'korean') AS korean_votes,
       count(*) FILTER (NOT qualifies) AS other_votes,
       avg((NOT voted_up)::INT) FILTER (lang = 'english') AS english_ratio,
       avg((NOT voted_up)::INT) FILTER (lang = 'korean') AS korean_ratio,
       avg((NOT voted_up)::INT) FILTER (NOT qualifies) AS other_ratio,
       korean_ratio - english_ratio AS gap
FROM dated_reviews WHERE date IS NOT NULL AND playtime >= 60 AND voted_up IS NOT NULL
GROUP BY entity_id, month
