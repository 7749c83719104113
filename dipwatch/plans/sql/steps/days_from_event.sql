-- How far each day of each phrase lies from the run date.
SELECT entity_id, raw_keyword, date, event_date, days_from_event FROM trend_unpivot
