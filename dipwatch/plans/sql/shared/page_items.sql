-- Every element of every readable page, with null for a field that is absent or of another type.
WITH elements AS (
    SELECT page_id, entity_id, lang, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM readable_pages
)
SELECT page_id, item_no::INT AS item_no, entity_id, lang,
       numbers[1] AS review_id, numbers[2] AS author_id, numbers[3] AS timestamp_created, numbers[4] AS playtime,
       CASE json_extract(item, '$.voted_up')::TEXT WHEN 'true' THEN true WHEN 'false' THEN false END AS voted_up
FROM (
    SELECT *, list_transform(
        json_extract(item, ['$.review_id', '$.author.author_id', '$.timestamp_created', '$.author.playtime_at_review']),
        lambda field: try_cast(regexp_extract(field::TEXT, '^-?\d+$') AS BIGINT)) AS numbers
    FROM elements
)
