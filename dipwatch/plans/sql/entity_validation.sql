-- The cleaned parameters and the checks that each entity fails.
SELECT entity_id, company, ticker, app_id, en_brand, ko_brand, zone, launch_day,
       concat_ws(',', if(company IS NULL, 'company', NULL), if(ticker IS NULL, 'ticker', NULL),
                 if(has_app_id, NULL, 'app_id'), if(en_brand IS NULL, 'en_brand', NULL),
                 if(ko_brand IS NULL, 'ko_brand', NULL), if(zone IS NULL, 'zone', NULL),
                 if(market_cap IS NULL, 'market_cap', NULL)) AS problems,
       problems = '' AS is_valid
FROM clean_entities
