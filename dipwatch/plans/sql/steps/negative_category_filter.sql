-- The readings of phrases about trouble.
SELECT * FROM phrase_tagging WHERE category IN ('bug', 'sentiment_neg')
