-- The publishers ranked by their riskiest game.
SELECT company, count(*) AS n_games, count(*) FILTER (risk_status = 'danger') AS n_danger,
       min(risk_status) AS risk_status, max(probability_pct) AS probability_pct,
       first(entity_id ORDER BY probability_pct DESC, entity_id) AS riskiest_entity_id,
       rank() OVER (ORDER BY max(probability_pct) DESC) AS risk_rank
FROM risk_prediction GROUP BY company
