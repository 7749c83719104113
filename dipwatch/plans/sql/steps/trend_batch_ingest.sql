-- The rows of both feeds that the run can see on its days.
SELECT * EXCLUDE (is_partial)
FROM (
    SELECT * RENAME (fetched_at AS en_fetched_at) FROM trend_en WHERE fetched_at < TIMESTAMP '2024-04-04'
    UNION ALL BY NAME
    SELECT * RENAME (fetched_at AS ko_fetched_at) FROM trend_ko WHERE fetched_at < TIMESTAMP '2024-04-04'
)
WHERE trend_date BETWEEN DATE '2024-03-04' AND DATE '2024-04-03'
