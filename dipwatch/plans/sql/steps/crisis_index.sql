-- The run's filled signals with their crisis index.
SELECT gap_fill.*, $raw_index AS crisis_index, $scaled_index AS crisis_index_scaled
FROM gap_fill JOIN crisis_index_fit ON true
