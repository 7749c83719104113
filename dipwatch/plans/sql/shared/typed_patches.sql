-- The patch log with its times, local days and hotfix flags.
WITH timed AS (
    SELECT p.*, d.day AS utc_date,
           CASE WHEN regexp_full_match(trim(patch_time, $spaces), '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN epoch(d.day + try_cast(trim(patch_time, $spaces) AS TIME))::BIGINT END AS utc_seconds
    FROM patches p LEFT JOIN date_texts d ON d.written = patch_date
)
SELECT timed.*, timezone(zone, to_timestamp(utc_seconds))::DATE AS local_date,
       patch_title IS NULL OR patch_title IN (SELECT marker FROM missing_markers)
           OR lower(patch_title) = 'no title' OR contains(lower(patch_title), 'hotfix') AS is_hotfix
FROM timed LEFT JOIN clean_entities USING (entity_id)
