-- The peak of each language's standing row per entity and day.
SELECT entity_id, trend_date, max(list_max(readings)) FILTER (feed = 'en') AS en_peak,
       max(list_max(readings)) FILTER (feed = 'ko') AS ko_peak, max(list_max(readings)) AS trend_value,
       bool_or(is_partial IS TRUE) AS is_partial
FROM standing_feed_rows GROUP BY entity_id, trend_date
