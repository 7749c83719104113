-- Each company's fold and what it brings.
SELECT company, (row_number() OVER (ORDER BY company) % 5)::INT AS fold, count(DISTINCT game_id) AS n_games,
       count(label) AS n_labelled, count(*) FILTER (label = 1) AS n_positive
FROM signal_history LEFT JOIN drop_label USING (game_id, obs_date)
GROUP BY company
