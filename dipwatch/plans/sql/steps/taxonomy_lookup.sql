-- Each game's distinct phrases with their tags.
SELECT term, entity_id, raw_keyword, coalesce(lang, '?') AS lang, coalesce(category, '?') AS category,
       coalesce(keyword, term) AS keyword
FROM last_token LEFT JOIN term_taxonomy USING (term)
