-- Each entity's newest computed hotfix count beside the one that is scored.
SELECT entity_id, date, computed.hotfix_count AS computed_count, scored.hotfix_count
FROM latest_row computed JOIN latest_inputs scored USING (entity_id, date)
