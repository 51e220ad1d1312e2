-- The primary keys that occur more than once.
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'name_basics' AS table_name, nconst AS key_value FROM name_basics
    UNION ALL SELECT 'title_basics', tconst FROM title_basics
    UNION ALL SELECT 'title_akas', title_id || ':' || ordering_no FROM title_akas
    UNION ALL SELECT 'title_crew', tconst FROM title_crew
    UNION ALL SELECT 'title_episode', tconst FROM title_episode
    UNION ALL SELECT 'title_principals', tconst || ':' || ordering_no FROM title_principals
    UNION ALL SELECT 'title_ratings', tconst FROM title_ratings
)
GROUP BY ALL
HAVING count(*) > 1
