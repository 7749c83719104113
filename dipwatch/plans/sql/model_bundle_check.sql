-- Each bundle's size, metrics and missing features.
WITH checked AS (
    SELECT *, list_filter(features, lambda f: f NOT IN (
        'close_price', 'volume', 'daily_return', 'volatility_7d', 'negative_pct', 'trend_value', 'hotfix_count',
        'crisis_index', 'crisis_index_scaled', 'market_cap', 'log_volume', 'log_market_cap', 'ema_5_return',
        'ema_3_neg', 'panic_signal', 'crisis_volume_ratio', 'neg_ratio_pct_chg')) AS missing
    FROM model_bundles
)
SELECT bundle_name, array_to_string(features, ',') AS feature_list, len(learners)::INT AS n_learners,
       list_sum(list_transform(learners, lambda learner: len(learner.trees)))::INT AS n_trees,
       coalesce(array_to_string(missing, ','), '') AS missing_features, len(missing) = 0 AS is_usable,
       list_contains(features, 'hotfix_count') AS uses_hotfix, threshold,
       coalesce(metrics.precision_rate, 0) AS precision_rate, coalesce(metrics.recall_rate, 0) AS recall_rate,
       coalesce(metrics.pr_auc, 0) AS pr_auc
FROM checked
