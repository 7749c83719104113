-- The reviews in the pooled languages.
SELECT * FROM reviews WHERE lang = 'english' UNION ALL SELECT * FROM reviews WHERE lang = 'korean'
