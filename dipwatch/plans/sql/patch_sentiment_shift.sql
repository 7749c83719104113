-- The negative share before and after each patch day.
SELECT p.entity_id, p.date AS local_date, n_patches,
       count(*) FILTER (r.date < p.date) AS votes_before, count(*) FILTER (r.date >= p.date) AS votes_after,
       avg((NOT voted_up)::INT) FILTER (r.date < p.date) AS ratio_before,
       avg((NOT voted_up)::INT) FILTER (r.date >= p.date) AS ratio_after, ratio_after - ratio_before AS shift
FROM patch_local_date p
LEFT JOIN epoch_local_date r ON r.entity_id = p.entity_id AND r.date BETWEEN p.date - 3 AND p.date + 3
GROUP BY p.entity_id, p.date, n_patches
