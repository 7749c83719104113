-- The history rows on which a game's verdict under the current model changes.
SELECT game_id, obs_date, company, drop_probability, risk_status
FROM risk_decision JOIN signal_history USING (game_id, obs_date)
QUALIFY risk_status != lag(risk_status, 1, 'safe') OVER (PARTITION BY game_id ORDER BY obs_date)
