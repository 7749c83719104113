-- The review pages that hold a complete JSON object, with their cursor and elements.
WITH documents AS MATERIALIZED (
    SELECT * EXCLUDE (body), body::JSON AS doc FROM review_pages WHERE http_status = 200 AND json_valid(body)
)
SELECT * EXCLUDE (doc), doc ->> '$.cursor' AS next_cursor,
       CASE WHEN json_type(doc, '$.reviews') = 'ARRAY' THEN json_extract(doc, '$.reviews[*]') ELSE [] END AS items
FROM documents
WHERE json_type(doc) = 'OBJECT'
