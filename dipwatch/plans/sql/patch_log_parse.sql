-- Each patch's UTC time and local day.
SELECT entity_id, build_id, utc_date, utc_seconds, local_date, (local_date - utc_date)::INT AS day_shift
FROM typed_patches
