-- What each input slot of the current model holds on each history day.
SELECT game_id, obs_date, (generate_subscripts(features, 1) - 1)::INT AS slot, inputs[unnest(features)] AS value
FROM history_inputs JOIN model_bundles ON bundle_name = 'current'
