-- Each entity's probability against what it would be with one feature at its mean over the history.
WITH filled AS (
    SELECT entity_id, feature, inputs[feature] AS feature_value, fill_value, threshold, features, learners, meta_bias,
           map_concat(inputs, map([feature], [fill_value])) AS inputs
    FROM latest_inputs JOIN feature_means ON true
), rescored AS (
    SELECT *, $stack_probability AS filled_probability FROM filled
)
SELECT entity_id, feature, feature_value, fill_value AS ordinary_value, drop_probability,
       drop_probability - filled_probability AS contribution,
       (drop_probability >= threshold) != (filled_probability >= threshold) AS is_decisive
FROM rescored JOIN risk_prediction USING (entity_id)
