-- Every history row scored by every bundle that it can feed.
SELECT bundle_name, game_id, obs_date, $stack_probability AS drop_probability,
       if(drop_probability >= threshold, 'danger', 'safe') AS risk_status
FROM history_inputs JOIN model_bundles ON list_has_all(map_keys(inputs), features)
