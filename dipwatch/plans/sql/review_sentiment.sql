-- Vote shares of crawled reviews on recent target dates.
WITH counted AS (
    SELECT entity_id, timezone(zone, to_timestamp(timestamp_created))::DATE AS date, voted_up
    FROM review_pages_ingest JOIN clean_entities USING (entity_id)
    WHERE has_app_id AND lang IN ('english', 'korean') AND playtime >= 60
)
SELECT entity_id, date, $vote_shares
FROM counted SEMI JOIN event_target_dates USING (entity_id, date)
GROUP BY entity_id, date
