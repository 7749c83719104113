-- The moving averages of the run's signals over their gaps, and over their filled values.
SELECT entity_id, date, m.negative_pct, m.trend_value,
       list_reduce(list({mean: m.negative_pct, weight: 1e0, a: 0.5e0}) OVER past, $aging_average).mean
           AS negative_pct_measured_ema,
       list_reduce(list(f.negative_pct) OVER past, lambda average, x: average / 2 + x / 2) AS negative_pct_filled_ema,
       list_reduce(list({mean: m.trend_value, weight: 1e0, a: 0.5e0}) OVER past, $aging_average).mean
           AS trend_value_measured_ema,
       list_reduce(list(f.trend_value) OVER past, lambda average, x: average / 2 + x / 2) AS trend_value_filled_ema
FROM signal_join m JOIN gap_fill f USING (entity_id, date)
WINDOW past AS (PARTITION BY entity_id ORDER BY date)
