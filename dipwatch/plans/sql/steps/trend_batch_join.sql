-- The run's English and Korean batches lined up by day.
SELECT entity_id, trend_date AS date,
       en.cells[1] AS en_crash, en.cells[2] AS en_bug, en.cells[3] AS en_optimization, en.cells[4] AS en_patch,
       ko.cells[1] AS ko_optimization, ko.cells[2] AS ko_bug, ko.cells[3] AS ko_patch, ko.cells[4] AS ko_update
FROM (SELECT * FROM run_batches WHERE feed = 'en') en
FULL JOIN (SELECT * FROM run_batches WHERE feed = 'ko') ko USING (entity_id, trend_date)
