-- The run's phrases with their tags.
SELECT entity_id, date, game, event, event_date, days_from_event, coalesce(lang, '?') AS lang,
       coalesce(category, '?') AS category, coalesce(keyword, term) AS keyword, raw_keyword, value
FROM trend_unpivot LEFT JOIN term_taxonomy USING (term)
