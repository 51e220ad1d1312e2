-- Every run of days on which a title was a series with the same tracked values.
WITH states AS (
    SELECT DISTINCT ON (tconst, dump_date)
           tconst, dump_date, is_deleted, title_type, is_adult,
           primary_title, original_title, genres,
           TRY_CAST(regexp_extract(COLUMNS(['start_year', 'end_year', 'runtime_minutes']),
                                   '^ *([+-]?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INTEGER)
    FROM (
        SELECT *, DATE '2025-12-31' AS dump_date, false AS is_deleted FROM title_basics
        UNION ALL BY NAME
        SELECT * FROM title_updates WHERE dump_date > DATE '2025-12-31'
    )
    ORDER BY update_id DESC
), dated AS (
    SELECT *, row_number() OVER by_date AS place, lead(dump_date) OVER by_date AS next_date
    FROM states
    WINDOW by_date AS (PARTITION BY tconst ORDER BY dump_date)
), runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY tconst, primary_title, original_title, genres, start_year, end_year,
                     runtime_minutes
        ORDER BY dump_date
    ) AS run
    FROM dated
    WHERE NOT is_deleted AND title_type = 'tvSeries' AND is_adult = 0 AND start_year >= 2000
)
SELECT tconst AS sk_title,
       row_number() OVER (PARTITION BY tconst ORDER BY min(dump_date))::INTEGER AS version_no,
       primary_title, original_title, genres, start_year, end_year, runtime_minutes,
       min(dump_date) AS valid_from, last(next_date ORDER BY dump_date) AS valid_to,
       valid_to IS NULL AS is_current
FROM runs
GROUP BY tconst, run, primary_title, original_title, genres, start_year, end_year, runtime_minutes
