-- One row per day of the run's batches and requested phrase.
SELECT days.entity_id, days.trend_date AS date, ko_brand AS game, 'Recent 30 Days' AS event,
       DATE '2024-04-03' AS event_date, (days.trend_date - DATE '2024-04-03')::INT AS days_from_event,
       k.term, raw_keyword, coalesce(b.cells[t.place], 0) AS value
FROM (SELECT DISTINCT entity_id, trend_date FROM run_batches) days
JOIN keyword_plan k USING (entity_id)
JOIN clean_entities USING (entity_id)
JOIN requested_terms t USING (term_no)
LEFT JOIN run_batches b ON b.entity_id = days.entity_id AND b.trend_date = days.trend_date AND b.feed = t.feed
