-- Each ticker's repeats, revisions, bad values and gaps.
WITH raw AS (
    SELECT ticker, count(*) AS n_rows, count(*) - count(DISTINCT (bar_date, fetched_at)) AS n_repeats
    FROM price_bars GROUP BY ticker
), days AS (
    SELECT ticker, count(*) AS n_dates, min(bar_date) AS first_date, max(bar_date) AS last_date,
           count(*) FILTER (first_fetched_at != last_fetched_at) AS n_revised,
           count(*) FILTER (isodow(bar_date) > 5) AS n_weekend,
           count(*) FILTER (close_price IS NULL OR NOT isfinite(close_price) OR close_price <= 0) AS n_bad_close,
           count(*) FILTER (volume IS NULL OR volume < 0) AS n_bad_volume
    FROM price_bars_upsert GROUP BY ticker
), gaps AS (
    SELECT ticker, count(*) FILTER (NOT has_bar) AS length
    FROM (SELECT *, sum(has_bar::INT) OVER (PARTITION BY ticker ORDER BY date) AS bars_before FROM calendar_align)
    GROUP BY ticker, bars_before
)
SELECT raw.*, days.* EXCLUDE (ticker),
       (SELECT coalesce(sum(length), 0)::BIGINT FROM gaps WHERE gaps.ticker = raw.ticker) AS n_missing,
       (SELECT coalesce(max(length), 0) FROM gaps WHERE gaps.ticker = raw.ticker) AS longest_gap
FROM raw JOIN days USING (ticker)
