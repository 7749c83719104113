-- Mean probability against observed falls per tenth of the scale.
SELECT bundle_name, least(floor(10 * drop_probability), 9)::INT AS band, count(*) AS n_rows,
       count(*) FILTER (label = 1) AS n_positive, avg(drop_probability) AS mean_probability,
       avg(label) AS observed_rate, avg((drop_probability - label) ** 2) AS brier
FROM labelled_scores GROUP BY bundle_name, band
