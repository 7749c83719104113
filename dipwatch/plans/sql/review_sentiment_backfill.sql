-- Vote shares of archived reviews on all target dates.
SELECT entity_id, date, $vote_shares FROM reviews_in_window GROUP BY entity_id, date
