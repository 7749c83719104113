-- What replacing each feature by its mean does to the current model's verdicts.
WITH filled AS (
    SELECT game_id, obs_date, feature, fill_value, map_concat(inputs, map([feature], [fill_value])) AS inputs
    FROM history_inputs JOIN feature_means ON true
), rescored AS (
    SELECT game_id, obs_date, feature, fill_value, $stack_probability AS filled_probability
    FROM filled JOIN model_bundles ON bundle_name = 'current'
)
SELECT feature, fill_value, avg(abs(filled_probability - drop_probability)) AS mean_abs_change,
       count(*) FILTER (risk_status = 'danger' AND filled_probability < threshold) AS n_to_safe,
       count(*) FILTER (risk_status = 'safe' AND filled_probability >= threshold) AS n_to_danger, count(*) AS n_rows
FROM rescored JOIN risk_decision USING (game_id, obs_date)
GROUP BY feature, fill_value
