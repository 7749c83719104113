-- Each feature's distribution in the run against that in the history.
WITH past AS (
    SELECT feature, avg(value) AS history_mean, stddev_pop(value) AS history_sd,
           coalesce(nullif(history_sd, 0), 1) AS unit
    FROM history_values GROUP BY feature
), present AS (
    SELECT unnest(map_keys(inputs)) AS feature, unnest(map_values(inputs)) AS value
    FROM (SELECT $master_inputs FROM risk_features)
)
SELECT feature, history_mean, history_sd, count(value) AS n_current, avg(value) AS current_mean,
       stddev_pop(value) AS current_sd, (avg(value) - history_mean) / unit AS shift,
       count(*) FILTER (abs(value - history_mean) > 3 * unit) AS n_outliers
FROM past LEFT JOIN present USING (feature)
GROUP BY feature, history_mean, history_sd, unit
