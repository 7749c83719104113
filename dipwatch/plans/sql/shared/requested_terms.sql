-- The eight requested terms, each with its place among its language's four values.
SELECT * FROM (VALUES
    (1, 'en', 1, 'crash'), (2, 'en', 2, 'bug'), (3, 'en', 3, 'optimization'), (4, 'en', 4, 'patch'),
    (5, 'ko', 1, '최적화'), (6, 'ko', 2, '버그'), (7, 'ko', 3, '패치'), (8, 'ko', 4, '업데이트')
) AS terms(term_no, feed, place, term)
