-- The earlier and the tracked games' days with their labels, and their index before and after refitting.
WITH merged AS (
    SELECT source, series_id, obs_date, company, if(isfinite(close_price), close_price, NULL) AS close_price, volume,
           if(isfinite(negative_pct), negative_pct, NULL) AS negative_pct,
           if(isfinite(trend_value), trend_value, NULL) AS trend_value, hotfix_count,
           if(isfinite(market_cap), market_cap, NULL) AS market_cap
    FROM (SELECT 'history' AS source, game_id AS series_id, * FROM signal_history
          UNION ALL BY NAME
          SELECT 'tracked' AS source, entity_id AS series_id, date AS obs_date, *
          FROM master_backfill WHERE date < DATE '2024-04-03')
), outlook AS (
    SELECT source, series_id, obs_date,
           CASE WHEN count(*) OVER ahead = 3
                THEN (min(close_price) OVER ahead <= 0.98::DOUBLE * nullif(close_price, 0))::INT END AS label
    FROM merged
    WHERE close_price >= 0 AND volume >= 0 AND negative_pct >= 0 AND trend_value >= 0 AND hotfix_count >= 0
      AND market_cap >= 0
    WINDOW ahead AS (PARTITION BY source, series_id ORDER BY obs_date ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
), pairs AS (
    SELECT negative_pct, trend_value FROM merged WHERE negative_pct IS NOT NULL AND trend_value IS NOT NULL
), loadings AS (
    SELECT $component FROM pairs
), refit AS (
    SELECT loadings.*, min($raw_index) AS index_min, max($raw_index) AS index_max FROM pairs, loadings GROUP BY ALL
), with_old AS (
    SELECT merged.*, label, $scaled_index AS old_index
    FROM merged LEFT JOIN outlook USING (source, series_id, obs_date) JOIN crisis_index_fit ON true
)
SELECT with_old.*, $scaled_index AS new_index FROM with_old, refit
