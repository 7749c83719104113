-- The current model's verdict on each history day.
SELECT game_id, obs_date, drop_probability, threshold, risk_status
FROM stack_score JOIN model_bundles USING (bundle_name) WHERE bundle_name = 'current'
