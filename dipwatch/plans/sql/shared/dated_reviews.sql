-- Every archived review with its zone, its local day and whether it counts towards sentiment.
SELECT r.*, zone,
       CASE WHEN timestamp_created BETWEEN -62135596800 AND 253402300799
            THEN timezone(zone, to_timestamp(timestamp_created))::DATE END AS date,
       coalesce(lang IN ('english', 'korean') AND playtime >= 60, false)
           AND timestamp_created IS NOT NULL AND voted_up IS NOT NULL AS qualifies
FROM reviews r LEFT JOIN clean_entities USING (entity_id)
