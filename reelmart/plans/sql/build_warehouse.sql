-- The size of every table of the star schema.
SELECT 'dim_filter' AS table_name, count(*) AS row_count, 4 AS column_count FROM dim_filter
UNION ALL SELECT 'dim_title', count(*), 8 FROM dim_title
UNION ALL SELECT 'dim_genres', count(*), 2 FROM dim_genres
UNION ALL SELECT 'dim_profession', count(*), 2 FROM dim_profession
UNION ALL SELECT 'dim_person', count(*), 5 FROM dim_person
UNION ALL SELECT 'dim_roles', count(*), 8 FROM dim_roles
UNION ALL SELECT 'dim_episode', count(*), 4 FROM dim_episode
UNION ALL SELECT 'dim_season', count(*), 3 FROM dim_season
UNION ALL SELECT 'dim_time', count(*), 5 FROM dim_time
UNION ALL SELECT 'bridge_genres', count(*), 4 FROM bridge_genres
UNION ALL SELECT 'bridge_profession_group', count(*), 4 FROM bridge_profession_group
UNION ALL SELECT 'bridge_kwn_titles', count(*), 4 FROM bridge_kwn_titles
UNION ALL SELECT 'fact_participations', count(*), 14 FROM fact_participations
UNION ALL SELECT 'fact_ratings', count(*), 6 FROM fact_ratings
UNION ALL SELECT 'fact_series_performance', count(*), 11 FROM fact_series_performance
