-- The rows and values of the two rating stars whose parent is missing.
WITH keys(child_table, column_name, parent_table, used, held) AS (
    SELECT 'fact_ratings', 'sk_episode', 'dim_episode', list(sk_episode),
           (SELECT list(sk_episode) FROM dim_episode) FROM fact_ratings
    UNION ALL SELECT 'fact_ratings', 'sk_person', 'dim_person', list(sk_person),
           (SELECT list(sk_person) FROM dim_person) FROM fact_ratings
    UNION ALL SELECT 'fact_ratings', 'sk_profession', 'dim_profession', list(sk_profession),
           (SELECT list(sk_profession) FROM dim_profession) FROM fact_ratings
    UNION ALL SELECT 'fact_ratings', 'sk_genre_group', 'bridge_genres', list(sk_genre_group),
           (SELECT list(sk_genre_group) FROM bridge_genres) FROM fact_ratings
    UNION ALL SELECT 'fact_series_performance', 'sk_title', 'dim_title', list(sk_title),
           (SELECT list(sk_title) FROM dim_title) FROM fact_series_performance
    UNION ALL SELECT 'fact_series_performance', 'sk_season_id', 'dim_season', list(sk_season_id),
           (SELECT list(sk_season_id) FROM dim_season) FROM fact_series_performance
    UNION ALL SELECT 'fact_series_performance', 'sk_time', 'dim_time', list(sk_time::VARCHAR),
           (SELECT list(sk_time::VARCHAR) FROM dim_time) FROM fact_series_performance
    UNION ALL SELECT 'fact_series_performance', 'sk_genre', 'dim_genres', list(sk_genre),
           (SELECT list(sk_genre) FROM dim_genres) FROM fact_series_performance
    UNION ALL SELECT 'dim_episode', 'sk_title', 'dim_title', list(sk_title),
           (SELECT list(sk_title) FROM dim_title) FROM dim_episode
    UNION ALL SELECT 'dim_season', 'sk_title', 'dim_title', list(sk_title),
           (SELECT list(sk_title) FROM dim_title) FROM dim_season
), checked AS (
    SELECT *, [value FOR value IN coalesce(used, [])
               IF NOT list_contains(coalesce(held, []), value)] AS orphans
    FROM keys
)
SELECT child_table, column_name, parent_table, coalesce(list_count(used), 0) AS checked_rows,
       len(orphans) AS orphan_rows, len(list_distinct(orphans)) AS orphan_values
FROM checked
