-- How often and how recently each entity's filled signals were measured.
SELECT entity_id, max(date) AS date, count(*) AS n_rows,
       count(negative_pct) AS review_rows,
       (max(date) - max(date) FILTER (negative_pct IS NOT NULL))::INT AS review_age_days,
       count(trend_value) AS trend_rows,
       (max(date) - max(date) FILTER (trend_value IS NOT NULL))::INT AS trend_age_days
FROM signal_join GROUP BY entity_id
