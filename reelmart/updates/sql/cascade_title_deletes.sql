-- The rows of each table that go with the withdrawn titles.
WITH withdrawn AS (
    SELECT tconst FROM last_title_updates SEMI JOIN title_basics USING (tconst) WHERE is_deleted
), counted(table_name, rows_before, rows_deleted) AS (
    SELECT 'title_basics', count(*), count(*) FILTER (tconst IN (FROM withdrawn))
    FROM title_basics
    UNION ALL SELECT 'title_principals', count(*), count(*) FILTER (tconst IN (FROM withdrawn))
    FROM title_principals
    UNION ALL SELECT 'title_ratings', count(*), count(*) FILTER (tconst IN (FROM withdrawn))
    FROM title_ratings
    UNION ALL SELECT 'title_crew', count(*), count(*) FILTER (tconst IN (FROM withdrawn))
    FROM title_crew
    UNION ALL SELECT 'title_akas', count(*), count(*) FILTER (title_id IN (FROM withdrawn))
    FROM title_akas
    UNION ALL SELECT 'title_episode', count(*),
        count(*) FILTER (tconst IN (FROM withdrawn) OR parent_tconst IN (FROM withdrawn))
    FROM title_episode
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counted
