WITH sentences AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
word_totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM sentences GROUP BY lang),
frequent AS (
    SELECT lang, array_to_string(words[first:first + n_words - 1], ' ') AS phrase, n_words, count(*) AS f
    FROM sentences, unnest(range(1, 6)) sizes(n_words), unnest(range(1, len(words) - n_words + 2)) starts(first)
    GROUP BY ALL HAVING f >= 100),
halves AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(string_split(phrase, ' ')[:k], ' ') AS head,
           array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS tail
    FROM frequent own, unnest(range(1, n_words)) cuts(k)
    WHERE NOT EXISTS (
        SELECT 1 FROM frequent longer
        WHERE longer.lang = own.lang AND longer.n_words > own.n_words AND longer.f >= own.f
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
weakest AS (
    SELECT h.lang, h.phrase, a, x.f AS l, y.f AS r, n, (1000::HUGEINT * a * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM halves h
    JOIN frequent x ON x.lang = h.lang AND x.phrase = head
    JOIN frequent y ON y.lang = h.lang AND y.phrase = tail
    JOIN word_totals t ON t.lang = h.lang
    QUALIFY row_number() OVER (PARTITION BY h.lang, h.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
