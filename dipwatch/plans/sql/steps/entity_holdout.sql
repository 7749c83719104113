-- The fold of each history row.
SELECT game_id, obs_date, company, fold FROM signal_history JOIN company_holdout USING (company)
