-- The day that each launch or patch date text stands for.
WITH texts AS (
    SELECT written, trim(written, $spaces) AS t
    FROM (SELECT launch_date AS written FROM entities UNION SELECT patch_date FROM patches)
)
SELECT written, (CASE
    WHEN t LIKE '%0000%' THEN NULL
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
    WHEN regexp_full_match(t, '\d\d? [A-Za-z]+ \d{4}') THEN try_strptime(t, ['%d %B %Y', '%d %b %Y'])
    WHEN regexp_full_match(t, '[A-Za-z]+ \d\d?, \d{4}') THEN try_strptime(t, '%B %d, %Y')
END)::DATE AS day
FROM texts
