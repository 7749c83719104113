-- The latest value of each phrase and day, tagged.
SELECT entity_id, raw_keyword, trend_date, term, lang, category, keyword, coalesce(interest, 0) AS value
FROM trend_phrases JOIN taxonomy_lookup USING (entity_id, raw_keyword)
QUALIFY row_number() OVER (PARTITION BY entity_id, raw_keyword, trend_date ORDER BY fetched_at DESC) = 1
