-- The thirteen features of each usable history row.
WITH returns AS (
    SELECT h.*, $scaled_index AS crisis_index_scaled,
           (close_price / nullif(lag(close_price) OVER (PARTITION BY game_id ORDER BY obs_date), 0) - 1) * 100 AS change
    FROM usable_history h JOIN crisis_index_fit ON true
), filled AS (
    SELECT *, coalesce(change, 0) AS daily_return,
           if(count(change) OVER week = 7, stddev_samp(change) OVER week, 0) AS volatility_7d
    FROM returns
    WINDOW week AS (PARTITION BY game_id ORDER BY obs_date ROWS 6 PRECEDING)
)
SELECT game_id, obs_date, company, daily_return, volatility_7d, negative_pct, trend_value, hotfix_count,
       crisis_index_scaled, $derived_features
FROM filled
WINDOW past AS (PARTITION BY game_id ORDER BY obs_date)
