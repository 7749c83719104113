-- Each history row's index under a fit on all earlier months.
WITH used AS (
    SELECT game_id, obs_date, negative_pct, trend_value, date_trunc('month', obs_date) AS month
    FROM signal_history WHERE isfinite(negative_pct) AND isfinite(trend_value)
), earlier AS (
    SELECT m.month, negative_pct, trend_value FROM (SELECT DISTINCT month FROM used) m JOIN used ON obs_date < m.month
), components AS (
    SELECT month, count(*) AS n_fit, $component FROM earlier GROUP BY month
), fits AS (
    SELECT components.*, min($raw_index) AS index_min, max($raw_index) AS index_max
    FROM components JOIN earlier USING (month) GROUP BY ALL
)
SELECT game_id, obs_date, n_fit, $raw_index AS crisis_index, $scaled_index AS crisis_index_scaled
FROM used JOIN fits USING (month)
