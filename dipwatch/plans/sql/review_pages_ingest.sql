-- The well-formed reviews on readable pages.
SELECT * FROM page_items WHERE timestamp_created IS NOT NULL AND playtime IS NOT NULL AND voted_up IS NOT NULL
