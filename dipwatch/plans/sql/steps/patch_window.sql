-- The seven days around each local patch day.
SELECT entity_id, date + unnest([-3, -2, -1, 0, 1, 2, 3]) AS date FROM patch_local_date
