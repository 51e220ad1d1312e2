-- The nulls and duplicates in the keys of the participation star.
WITH checks(table_name, key_columns, keys) AS (
    SELECT 'dim_profession', 'sk_profession', list([sk_profession]) FROM dim_profession
    UNION ALL SELECT 'dim_person', 'sk_person', list([sk_person]) FROM dim_person
    UNION ALL SELECT 'dim_roles', 'sk_role', list([sk_role]) FROM dim_roles
    UNION ALL SELECT 'dim_genres', 'sk_genre', list([sk_genre]) FROM dim_genres
    UNION ALL SELECT 'dim_title', 'sk_title', list([sk_title]) FROM dim_title
    UNION ALL SELECT 'bridge_profession_group', 'sk_person,sk_profession',
                     list([sk_person, sk_profession]) FROM bridge_profession_group
    UNION ALL SELECT 'bridge_genres', 'sk_title,sk_genre',
                     list([sk_title, sk_genre]) FROM bridge_genres
    UNION ALL SELECT 'bridge_kwn_titles', 'sk_title,sk_person',
                     list([sk_title, sk_person]) FROM bridge_kwn_titles
    UNION ALL SELECT 'fact_participations', 'sk_person,sk_title,sk_role',
                     list([sk_person, sk_title, sk_role]) FROM fact_participations
    UNION ALL SELECT 'fact_participations', 'sk_person,sk_title,category,job',
                     list([sk_person, sk_title, category, job]) FROM fact_participations
), counted AS (
    SELECT table_name, key_columns, len(key) - list_count(key) AS missing, count(*) AS n
    FROM (SELECT table_name, key_columns, unnest(keys) AS key FROM checks)
    GROUP BY table_name, key_columns, key
), totals AS (
    SELECT table_name, key_columns, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n * missing), 0)::BIGINT AS null_key_values,
           coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS duplicate_rows,
           null_key_values = 0 AND duplicate_rows = 0 AS passed
    FROM (SELECT table_name, key_columns FROM checks)
    LEFT JOIN counted USING (table_name, key_columns)
    GROUP BY table_name, key_columns
)
SELECT *, count_if(passed) OVER ()::INTEGER AS checks_passed FROM totals
