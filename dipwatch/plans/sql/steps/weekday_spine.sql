-- Each entity's weekdays in the run, warm-up included.
SELECT * FROM (SELECT entity_id, DATE '2024-04-03' - unnest(range(41))::INT AS date FROM entities)
WHERE isodow(date) < 6
