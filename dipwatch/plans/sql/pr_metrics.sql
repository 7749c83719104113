-- Each bundle's precision and recall, and the mean precision at the scores of its positive rows.
SELECT s.bundle_name, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (risk_status = 'danger') AS n_flagged,
       count(*) FILTER (risk_status = 'danger' AND label = 1) AS n_hits,
       coalesce(avg(label) FILTER (risk_status = 'danger'), 0) AS precision_rate,
       coalesce(avg((risk_status = 'danger')::INT) FILTER (label = 1), 0) AS recall_rate,
       coalesce(avg(c.precision_rate) FILTER (label = 1), 0) AS pr_auc
FROM labelled_scores s
JOIN fbeta_threshold c ON c.bundle_name = s.bundle_name AND cutoff_bp = round(drop_probability * 10000)
GROUP BY s.bundle_name
