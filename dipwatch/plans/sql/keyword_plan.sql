-- The eight phrases of each game that has both brands.
SELECT entity_id, term_no, feed AS lang, if(feed = 'ko', 'KR', '') AS geo, term,
       if(feed = 'ko', ko_brand, en_brand) || ' ' || term AS raw_keyword
FROM clean_entities JOIN requested_terms ON en_brand IS NOT NULL AND ko_brand IS NOT NULL
