-- One row per history row and feature.
SELECT game_id, obs_date, feature, value::DOUBLE AS value
FROM history_features UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (game_id, obs_date, company))))
