-- The aggregates that standardize two signals and find their first principal component.
avg(negative_pct) AS mean_neg,
if(min(negative_pct) = max(negative_pct), 1, stddev_pop(negative_pct)) AS sd_neg,
avg(trend_value) AS mean_trend,
if(min(trend_value) = max(trend_value), 1, stddev_pop(trend_value)) AS sd_trend,
CASE WHEN (min(negative_pct) = max(negative_pct)) = (min(trend_value) = max(trend_value)) THEN sqrt(0.5)
     ELSE (min(trend_value) = max(trend_value))::INT END AS load_neg,
CASE WHEN (min(negative_pct) = max(negative_pct)) = (min(trend_value) = max(trend_value))
     THEN sqrt(0.5) * if(corr(negative_pct, trend_value) < -1e-12, -1, 1)
     ELSE (min(negative_pct) = max(negative_pct))::INT END AS load_trend
