-- The nulls in every required source column.
WITH filled AS (
    SELECT 'name_basics' AS table_name, count(*) AS row_count,
           count(COLUMNS(['nconst', 'primary_name']))
    FROM name_basics
    UNION ALL BY NAME
    SELECT 'title_basics' AS table_name, count(*) AS row_count,
           count(COLUMNS(['tconst', 'title_type', 'primary_title', 'original_title', 'is_adult']))
    FROM title_basics
    UNION ALL BY NAME
    SELECT 'title_akas' AS table_name, count(*) AS row_count,
           count(COLUMNS(['title_id', 'ordering_no', 'title']))
    FROM title_akas
    UNION ALL BY NAME
    SELECT 'title_crew' AS table_name, count(*) AS row_count, count(COLUMNS(['tconst']))
    FROM title_crew
    UNION ALL BY NAME
    SELECT 'title_episode' AS table_name, count(*) AS row_count,
           count(COLUMNS(['tconst', 'parent_tconst']))
    FROM title_episode
    UNION ALL BY NAME
    SELECT 'title_principals' AS table_name, count(*) AS row_count,
           count(COLUMNS(['tconst', 'ordering_no', 'nconst', 'category']))
    FROM title_principals
    UNION ALL BY NAME
    SELECT 'title_ratings' AS table_name, count(*) AS row_count,
           count(COLUMNS(['tconst', 'average_rating', 'num_votes']))
    FROM title_ratings
)
SELECT table_name, column_name, row_count, row_count - present AS null_count,
       present = row_count AS passed
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
