-- The risk report.
WITH scored AS (SELECT *, $stack_probability AS drop_probability FROM latest_inputs)
SELECT entity_id, company, date, hotfix_count, drop_probability,
       round(drop_probability * 100, 1) AS probability_pct, round(threshold * 100, 1) AS threshold_pct,
       if(drop_probability >= threshold, 'danger', 'safe') AS risk_status,
       round(coalesce(metrics.precision_rate, 0) * 100, 1) AS precision_pct,
       round(coalesce(metrics.recall_rate, 0) * 100, 1) AS recall_pct,
       round(coalesce(metrics.pr_auc, 0), 4) AS pr_auc
FROM scored
