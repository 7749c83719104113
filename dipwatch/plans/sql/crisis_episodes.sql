-- Each entity's unbroken runs of a scaled crisis index of at least 70.
WITH numbered AS (
    SELECT *, row_number() OVER past AS place, lag(close_price) OVER past AS close_before,
           date = max(date) OVER (PARTITION BY entity_id) AS is_last
    FROM master_backfill
    WINDOW past AS (PARTITION BY entity_id ORDER BY date)
), high AS (
    SELECT *, place - row_number() OVER (PARTITION BY entity_id ORDER BY date) AS episode
    FROM numbered WHERE crisis_index_scaled >= 70
)
SELECT entity_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
       max(crisis_index_scaled) AS peak_index, first(date ORDER BY crisis_index_scaled DESC, date) AS peak_date,
       sum(hotfix_count)::BIGINT AS hotfixes,
       (last(close_price ORDER BY date) / nullif(first(close_before ORDER BY date), 0) - 1) * 100 AS price_change,
       bool_or(is_last) AS is_open
FROM high GROUP BY entity_id, episode
