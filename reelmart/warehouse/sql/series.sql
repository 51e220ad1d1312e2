-- The non-adult television series from 2000 onwards, and whether anyone is credited on them.
SELECT tconst AS sk_title, * EXCLUDE (tconst),
       tconst IN (SELECT tconst FROM title_principals) AS is_credited
FROM typed_titles
WHERE title_type = 'tvSeries' AND is_adult = 0 AND start_year >= 2000
