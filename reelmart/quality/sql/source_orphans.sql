-- The title and person ids that rows point to but that the catalog lacks.
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'title_akas' AS table_name, 'title_id' AS column_name, title_id AS missing_id
    FROM title_akas
    UNION ALL SELECT 'title_crew', 'tconst', tconst FROM title_crew
    UNION ALL SELECT 'title_episode', 'tconst', tconst FROM title_episode
    UNION ALL SELECT 'title_episode', 'parent_tconst', parent_tconst FROM title_episode
    UNION ALL SELECT 'title_principals', 'tconst', tconst FROM title_principals
    UNION ALL SELECT 'title_ratings', 'tconst', tconst FROM title_ratings
) ANTI JOIN title_basics ON tconst = missing_id
GROUP BY ALL
UNION ALL
SELECT 'title_principals', 'nconst', nconst, count(*)
FROM title_principals ANTI JOIN name_basics USING (nconst)
GROUP BY nconst
