-- Each entity's signals on weekdays and on weekends.
WITH votes AS (
    SELECT entity_id, count(*) FILTER (isodow(date) < 6) AS weekday_n, count(*) FILTER (isodow(date) > 5) AS weekend_n,
           avg((NOT voted_up)::INT) FILTER (isodow(date) < 6) AS weekday_ratio,
           avg((NOT voted_up)::INT) FILTER (isodow(date) > 5) AS weekend_ratio
    FROM reviews_in_window GROUP BY entity_id
), fixes AS (
    SELECT entity_id, count(*) FILTER (isodow(utc_date) < 6) AS weekday_n,
           count(*) FILTER (isodow(utc_date) > 5) AS weekend_n
    FROM typed_patches WHERE is_hotfix GROUP BY entity_id
), peaks AS (
    SELECT entity_id, max(trend_value) FILTER (isodow(date) < 6) AS weekday_peak,
           max(trend_value) FILTER (isodow(date) > 5) AS weekend_peak
    FROM daily_trend_peak GROUP BY entity_id
)
SELECT entity_id, coalesce(votes.weekday_n, 0) AS weekday_votes, coalesce(votes.weekend_n, 0) AS weekend_votes,
       weekday_ratio, weekend_ratio, coalesce(fixes.weekday_n, 0) AS weekday_hotfixes,
       coalesce(fixes.weekend_n, 0) AS weekend_hotfixes, weekday_peak, weekend_peak
FROM entities LEFT JOIN votes USING (entity_id) LEFT JOIN fixes USING (entity_id) LEFT JOIN peaks USING (entity_id)
