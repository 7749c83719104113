-- The current model's verdict on every master row, with the length of its run of danger.
WITH featured AS (
    SELECT *, $derived_features FROM master_backfill WINDOW past AS (PARTITION BY entity_id ORDER BY date)
), scored AS (
    SELECT entity_id, date, threshold, $stack_probability AS drop_probability
    FROM (SELECT entity_id, date, $master_inputs FROM featured) JOIN model_bundles ON bundle_name = 'current'
), runs AS (
    SELECT *, if(drop_probability >= threshold, 'danger', 'safe') AS risk_status,
           count(*) FILTER (drop_probability < threshold) OVER (PARTITION BY entity_id ORDER BY date) AS safe_rows
    FROM scored
)
SELECT entity_id, date, drop_probability, risk_status,
       (count(*) FILTER (risk_status = 'danger') OVER (PARTITION BY entity_id, safe_rows ORDER BY date))::INT
           AS danger_streak
FROM runs
