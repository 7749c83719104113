-- Each entity's newest feature row.
SELECT * FROM risk_features QUALIFY date = max(date) OVER (PARTITION BY entity_id)
