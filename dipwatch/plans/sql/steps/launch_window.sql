-- Each launch day and the three days after.
SELECT entity_id, launch_day + unnest([0, 1, 2, 3]) AS date
FROM clean_entities WHERE zone IS NOT NULL AND launch_day IS NOT NULL
