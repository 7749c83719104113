-- Whether one of the next three closes is at least 2% lower.
WITH outlook AS (
    SELECT game_id, obs_date, close_price,
           CASE WHEN count(*) OVER ahead = 3 THEN min(close_price) OVER ahead END AS lowest_close,
           CASE WHEN count(*) OVER ahead = 3 THEN max(obs_date) OVER ahead END AS horizon_date
    FROM usable_history
    WINDOW ahead AS (PARTITION BY game_id ORDER BY obs_date ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
)
SELECT *, (lowest_close <= 0.98::DOUBLE * nullif(close_price, 0))::INT AS label FROM outlook
