-- The rows and values of the participation star whose parent is missing.
WITH declared(column_name, parent_table, children) AS (VALUES
    ('sk_person', 'dim_person',
     ['dim_roles', 'bridge_profession_group', 'bridge_kwn_titles', 'fact_participations']),
    ('sk_title', 'dim_title',
     ['dim_roles', 'bridge_genres', 'bridge_kwn_titles', 'fact_participations']),
    ('sk_profession_group', 'bridge_profession_group', ['dim_person', 'fact_participations']),
    ('sk_genre_group', 'bridge_genres', ['dim_title', 'fact_participations']),
    ('sk_profession', 'dim_profession', ['bridge_profession_group']),
    ('sk_genre', 'dim_genres', ['bridge_genres']),
    ('sk_kwn_title_group', 'bridge_kwn_titles', ['fact_participations'])
), key_values AS (
    SELECT owner, column_name, value FROM (
        SELECT 'dim_person' AS owner, * FROM dim_person
        UNION ALL BY NAME SELECT 'dim_title' AS owner, * FROM dim_title
        UNION ALL BY NAME SELECT 'dim_roles' AS owner, * FROM dim_roles
        UNION ALL BY NAME SELECT 'dim_genres' AS owner, * FROM dim_genres
        UNION ALL BY NAME SELECT 'dim_profession' AS owner, * FROM dim_profession
        UNION ALL BY NAME SELECT 'bridge_genres' AS owner, * FROM bridge_genres
        UNION ALL BY NAME SELECT 'bridge_kwn_titles' AS owner, * FROM bridge_kwn_titles
        UNION ALL BY NAME SELECT 'bridge_profession_group' AS owner, * FROM bridge_profession_group
        UNION ALL BY NAME SELECT 'fact_participations' AS owner, * FROM fact_participations
    ) UNPIVOT (value FOR column_name IN (COLUMNS('^sk_')))
), checked AS (
    SELECT d.*, c.value, NOT EXISTS (
        SELECT 1 FROM key_values p
        WHERE p.owner = d.parent_table AND p.column_name = d.column_name AND p.value = c.value
    ) AS is_orphan
    FROM (SELECT unnest(children) AS child_table, column_name, parent_table FROM declared) d
    LEFT JOIN key_values c ON c.owner = d.child_table AND c.column_name = d.column_name
)
SELECT child_table, column_name, parent_table, count(value) AS checked_rows,
       count(value) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT value) FILTER (is_orphan) AS orphan_values
FROM checked
GROUP BY ALL
