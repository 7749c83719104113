-- The highest trouble-related reading per entity and day.
WITH every_reading AS (
    SELECT entity_id, trend_date, term, readings[place] AS value
    FROM standing_feed_rows JOIN requested_terms USING (feed)
    UNION ALL
    SELECT entity_id, trend_date, term, value FROM phrase_tagging
)
SELECT entity_id, trend_date AS date, value AS trend_value, term AS peak_term
FROM every_reading JOIN term_taxonomy USING (term)
WHERE category IN ('bug', 'sentiment_neg')
QUALIFY row_number() OVER (PARTITION BY entity_id, trend_date ORDER BY value DESC, term) = 1
