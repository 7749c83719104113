-- Each game's distinct phrases with their last word.
SELECT DISTINCT entity_id, raw_keyword, regexp_extract(rtrim(raw_keyword, $spaces), '[^' || $spaces || ']*$') AS term
FROM trend_phrases
