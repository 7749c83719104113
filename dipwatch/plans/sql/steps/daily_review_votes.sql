-- Vote shares of archived reviews on all days.
SELECT entity_id, date, $vote_shares FROM epoch_local_date WHERE date IS NOT NULL GROUP BY entity_id, date
