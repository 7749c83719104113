-- How far each entity got in the run.
WITH counts AS (
    SELECT entity_id, market_cap,
           (SELECT count(*) FROM finance_features x WHERE x.entity_id = e.entity_id) AS finance_rows,
           (SELECT count(*) FROM review_sentiment x WHERE x.entity_id = e.entity_id) AS review_rows,
           (SELECT count(*) FROM trend_summary x WHERE x.entity_id = e.entity_id) AS trend_rows,
           (SELECT count(*) FROM master_dataset x WHERE x.entity_id = e.entity_id) AS master_rows
    FROM clean_entities e
)
SELECT entity_id, finance_rows, review_rows, trend_rows, master_rows,
       CASE WHEN finance_rows = 0 THEN 'no_finance' WHEN review_rows = 0 THEN 'no_reviews'
            WHEN trend_rows = 0 THEN 'no_trend' WHEN market_cap IS NULL THEN 'bad_market_cap'
            ELSE 'scored' END AS outcome,
       risk_status
FROM counts LEFT JOIN risk_prediction USING (entity_id)
