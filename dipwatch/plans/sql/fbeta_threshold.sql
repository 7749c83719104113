-- Each bundle's precision, recall and F0.7 at each of its scores.
WITH curve AS (
    SELECT DISTINCT bundle_name, cutoff_bp, count(*) OVER flagged AS n_flagged,
           (sum(label) OVER flagged)::BIGINT AS n_hits, sum(label) OVER (PARTITION BY bundle_name) AS positives
    FROM (SELECT *, round(drop_probability * 10000)::INT AS cutoff_bp FROM labelled_scores)
    WINDOW flagged AS (PARTITION BY bundle_name ORDER BY cutoff_bp DESC)
)
SELECT bundle_name, cutoff_bp, n_flagged, n_hits, n_hits / n_flagged AS precision_rate,
       n_hits / greatest(positives, 1) AS recall_rate, 149 * n_hits / (49 * positives + 100 * n_flagged) AS f_beta,
       row_number() OVER (PARTITION BY bundle_name ORDER BY f_beta DESC, cutoff_bp DESC) = 1 AS is_best
FROM curve
