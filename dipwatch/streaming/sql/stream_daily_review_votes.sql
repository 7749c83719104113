-- Daily vote shares of the reviews that landed within 72 hours.
SELECT entity_id, date, $vote_shares
FROM epoch_local_date
WHERE date IS NOT NULL AND epoch_us(landed_at) <= (timestamp_created::HUGEINT + 72 * 3600) * 1000000
GROUP BY entity_id, date
