-- Each entity's number and range of recent target dates.
SELECT entity_id, count(date) AS n_days, min(date) AS first_date, max(date) AS last_date,
       count(date) > 0 AND has_app_id AS needs_reviews
FROM clean_entities LEFT JOIN event_target_dates USING (entity_id)
GROUP BY entity_id, has_app_id
