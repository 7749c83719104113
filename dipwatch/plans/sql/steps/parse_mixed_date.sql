-- Each patch's date text and day.
SELECT entity_id, build_id, patch_date, utc_date FROM typed_patches
