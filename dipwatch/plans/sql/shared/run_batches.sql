-- The run's days in each entity's newest batch of each language.
SELECT *
FROM (
    SELECT * FROM feed_rows WHERE fetched_at < TIMESTAMP '2024-04-04'
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY entity_id, feed)
)
WHERE trend_date BETWEEN DATE '2024-03-04' AND DATE '2024-04-03'
