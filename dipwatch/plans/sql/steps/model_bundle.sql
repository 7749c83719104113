-- The current model's verdict on each game's last day.
SELECT * EXCLUDE (threshold) FROM risk_decision QUALIFY obs_date = max(obs_date) OVER (PARTITION BY game_id)
