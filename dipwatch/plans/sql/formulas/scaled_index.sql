-- The crisis index on the scale on which the history spans 0 to 100.
100 * ($raw_index - index_min) / coalesce(nullif(index_max - index_min, 0), 1)
