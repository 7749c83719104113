-- The run's signals filled forward, then backward, then with 0.
SELECT entity_id, date,
       coalesce(last_value(negative_pct IGNORE NULLS) OVER past,
                last_value(negative_pct IGNORE NULLS) OVER future, 0) AS negative_pct,
       coalesce(last_value(trend_value IGNORE NULLS) OVER past,
                last_value(trend_value IGNORE NULLS) OVER future, 0) AS trend_value,
       coalesce(hotfix_count, 0) AS hotfix_count
FROM signal_join
WINDOW past AS (PARTITION BY entity_id ORDER BY date), future AS (PARTITION BY entity_id ORDER BY date DESC)
