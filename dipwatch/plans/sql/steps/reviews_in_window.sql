-- The qualifying reviews on target dates.
SELECT * FROM epoch_local_date SEMI JOIN target_date_union USING (entity_id, date)
