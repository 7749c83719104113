-- Per month, the verdicts against the falls that followed.
WITH judged AS (
    SELECT date, risk_status = 'danger' AS warned, min(close_price) OVER ahead <= 0.98::DOUBLE * close_price AS fell
    FROM risk_backfill JOIN master_backfill USING (entity_id, date)
    WINDOW ahead AS (PARTITION BY entity_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
    QUALIFY close_price > 0 AND count(*) OVER ahead = 3
)
SELECT date_trunc('month', date)::DATE AS month,
       count(*) FILTER (warned AND fell) AS hits, count(*) FILTER (warned AND NOT fell) AS false_alarms,
       count(*) FILTER (NOT warned AND fell) AS misses, count(*) FILTER (NOT warned AND NOT fell) AS quiet,
       hits / greatest(hits + false_alarms, 1) AS precision_rate, hits / greatest(hits + misses, 1) AS recall_rate
FROM judged GROUP BY month
