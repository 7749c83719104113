-- Each entity's reviews by the first rule that removes them.
SELECT entity_id,
       CASE WHEN zone IS NULL THEN 'no_zone'
            WHEN timestamp_created IS NULL OR playtime IS NULL OR voted_up IS NULL THEN 'malformed'
            WHEN lang IS NULL OR lang NOT IN ('english', 'korean') THEN 'other_language'
            WHEN playtime < 60 THEN 'short_playtime'
            WHEN t.date IS NULL THEN 'off_window' ELSE 'kept' END AS outcome,
       count(*) AS n_reviews, count(*) FILTER (NOT voted_up) AS n_negative,
       count(*) / sum(count(*)) OVER (PARTITION BY entity_id) AS share
FROM dated_reviews LEFT JOIN target_date_union t USING (entity_id, date)
GROUP BY entity_id, outcome
