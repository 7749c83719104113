-- The entities with null for whatever is blank or invalid.
WITH iana AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%'
      AND (length(name) != 3
           OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
)
SELECT entity_id,
       nullif(trim(company, $spaces), '') AS company,
       nullif(trim(ticker, $spaces), '') AS ticker,
       nullif(trim(app_id, $spaces), '') AS app_id,
       nullif(trim(en_brand, $spaces), '') AS en_brand,
       nullif(trim(ko_brand, $spaces), '') AS ko_brand,
       coalesce(regexp_full_match(trim(app_id, $spaces), '[0-9]+'), false) AS has_app_id,
       iana.name AS zone,
       d.day AS launch_day,
       CASE WHEN isfinite(market_cap) AND market_cap >= 0 THEN market_cap END AS market_cap,
       list_filter(list_transform(hotfix_answers, lambda a: trim(a, $spaces)),
                   lambda a: regexp_full_match(a, '[+-]?[0-9]+') AND try_cast(a AS BIGINT) >= 0)[1]::BIGINT AS answer
FROM entities
LEFT JOIN iana ON iana.name = coalesce(nullif(trim(tz, $spaces), ''), 'Asia/Seoul')
LEFT JOIN date_texts d ON d.written = launch_date
