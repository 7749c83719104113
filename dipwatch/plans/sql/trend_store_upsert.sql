-- Both languages' standing values per entity and day.
SELECT entity_id, trend_date,
       coalesce(en.cells[1], 0) AS en_crash, coalesce(en.cells[2], 0) AS en_bug,
       coalesce(en.cells[3], 0) AS en_optimization, coalesce(en.cells[4], 0) AS en_patch,
       coalesce(ko.cells[1], 0) AS ko_optimization, coalesce(ko.cells[2], 0) AS ko_bug,
       coalesce(ko.cells[3], 0) AS ko_patch, coalesce(ko.cells[4], 0) AS ko_update,
       en.is_partial IS TRUE OR ko.is_partial IS TRUE AS is_partial,
       en.fetched_at AS en_fetched_at, ko.fetched_at AS ko_fetched_at
FROM (SELECT * FROM standing_feed_rows WHERE feed = 'en') en
FULL JOIN (SELECT * FROM standing_feed_rows WHERE feed = 'ko') ko USING (entity_id, trend_date)
