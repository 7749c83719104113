-- Each signal's correlation with the return some rows away.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY obs_date) AS place FROM history_features
), wanted AS (
    SELECT game_id, feature AS signal, value, lead_rows, place + lead_rows AS place
    FROM (SELECT game_id, obs_date, place, unnest(range(-5, 6))::INT AS lead_rows FROM numbered)
    JOIN history_values USING (game_id, obs_date)
    WHERE feature IN ('negative_pct', 'trend_value', 'hotfix_count', 'crisis_index_scaled')
)
SELECT signal, lead_rows, count(daily_return) AS n_pairs, nullif(corr(value, daily_return), 'nan') AS correlation
FROM wanted LEFT JOIN numbered USING (game_id, place)
GROUP BY signal, lead_rows
