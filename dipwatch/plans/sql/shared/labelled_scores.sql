-- Each stored model's verdicts on the history rows that have a label.
SELECT s.*, label FROM stack_score s JOIN drop_label USING (game_id, obs_date) WHERE label IS NOT NULL
