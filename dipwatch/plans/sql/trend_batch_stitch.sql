-- Each day's peak on the scale of its segment, chained one batch at a time.
WITH RECURSIVE days AS (
    SELECT entity_id, feed AS lang, trend_date, list_sum(readings) AS total, list_max(readings) AS peak,
           dense_rank() OVER (PARTITION BY entity_id, feed ORDER BY fetched_at) AS batch
    FROM feed_rows WHERE is_partial IS NOT TRUE
), links AS (
    SELECT b.entity_id, b.lang, b.batch, sum(a.total) / sum(b.total) AS ratio
    FROM days a JOIN days b USING (entity_id, lang, trend_date)
    WHERE b.batch = a.batch + 1
    GROUP BY ALL HAVING sum(a.total) > 0 AND sum(b.total) > 0
), batches AS (
    SELECT DISTINCT entity_id, lang, batch, ratio FROM days LEFT JOIN links USING (entity_id, lang, batch)
), chained AS (
    SELECT entity_id, lang, batch, 1 AS segment, 1::DOUBLE AS factor FROM batches WHERE batch = 1
    UNION ALL
    SELECT b.entity_id, b.lang, b.batch, segment + (ratio IS NULL)::INT, coalesce(factor * ratio, 1)
    FROM chained c JOIN batches b ON b.entity_id = c.entity_id AND b.lang = c.lang AND b.batch = c.batch + 1
)
SELECT entity_id, lang, trend_date, segment, factor, factor * peak AS stitched_peak
FROM days JOIN chained USING (entity_id, lang, batch)
QUALIFY batch = max(batch) OVER (PARTITION BY entity_id, lang, trend_date)
