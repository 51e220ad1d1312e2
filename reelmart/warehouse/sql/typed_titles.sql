-- Every title, with the numbers that its text columns stand for.
SELECT tconst, title_type, primary_title, original_title, is_adult, genres,
       TRY_CAST(regexp_extract(COLUMNS(['start_year', 'end_year', 'runtime_minutes']),
                               '^ *([+-]?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INTEGER)
FROM title_basics
