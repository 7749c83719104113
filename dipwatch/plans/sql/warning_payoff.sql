-- Holding each share against leaving it for the three days after every warning.
WITH warnings AS (
    SELECT ticker, date, bool_or(risk_status = 'danger') AS warned
    FROM risk_backfill JOIN clean_entities USING (entity_id) GROUP BY ALL
), days AS (
    SELECT ticker, date, warned,
           coalesce(bool_or(warned) OVER (past ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), false) AS is_out,
           if(close_price > 0 AND lag(close_price) OVER past > 0, close_price / lag(close_price) OVER past, 1) AS factor
    FROM finance_backfill JOIN warnings USING (ticker, date) WINDOW past AS (PARTITION BY ticker ORDER BY date)
), holdings AS (
    SELECT *, product(factor) OVER past AS held, product(if(is_out, 1, factor)) OVER past AS followed
    FROM days WINDOW past AS (PARTITION BY ticker ORDER BY date)
), falls AS (
    SELECT *, 1 - held / greatest(max(held) OVER past, 1) AS held_fall,
           1 - followed / greatest(max(followed) OVER past, 1) AS followed_fall
    FROM holdings WINDOW past AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, count(*) AS n_days, count(*) FILTER (warned) AS n_warned, count(*) FILTER (is_out) AS n_out,
       arg_max(held, date) AS hold_value, arg_max(followed, date) AS follow_value,
       max(held_fall) AS hold_drawdown, max(followed_fall) AS follow_drawdown
FROM falls GROUP BY ticker
