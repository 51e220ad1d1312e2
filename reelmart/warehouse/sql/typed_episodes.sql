-- Every episode, with the numbers that its text columns stand for.
SELECT tconst, parent_tconst,
       TRY_CAST(regexp_extract(COLUMNS(['season_number', 'episode_number']),
                               '^ *([+-]?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INTEGER)
FROM title_episode
