-- The ids in known-for, director and writer lists that the catalog lacks.
SELECT 'name_basics' AS table_name, 'known_for_titles' AS column_name, missing_id,
       count(DISTINCT nconst) AS row_count
FROM (SELECT nconst, unnest(string_split(known_for_titles, ',')) AS missing_id FROM name_basics)
ANTI JOIN title_basics ON tconst = missing_id
GROUP BY missing_id
UNION ALL
SELECT 'title_crew', column_name, missing_id, count(DISTINCT tconst)
FROM (
    SELECT tconst, column_name, unnest(string_split(ids, ',')) AS missing_id
    FROM title_crew UNPIVOT (ids FOR column_name IN (directors, writers))
) ANTI JOIN name_basics ON nconst = missing_id
GROUP BY column_name, missing_id
