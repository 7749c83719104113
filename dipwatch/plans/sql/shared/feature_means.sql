-- The mean over the history of each feature of the current bundle.
SELECT feature, avg(value) AS fill_value
FROM history_values JOIN model_bundles ON bundle_name = 'current' AND list_contains(features, feature)
GROUP BY feature
