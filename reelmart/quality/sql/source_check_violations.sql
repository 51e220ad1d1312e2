-- The values that lie outside their declared range.
SELECT 'title_basics' AS table_name, 'runtime_minutes' AS column_name, tconst,
       runtime_minutes::DOUBLE AS bad_value
FROM typed_titles WHERE runtime_minutes <= 0
UNION ALL SELECT 'title_episode', 'season_number', tconst, season_number
FROM typed_episodes WHERE season_number <= 0
UNION ALL SELECT 'title_episode', 'episode_number', tconst, episode_number
FROM typed_episodes WHERE episode_number <= 0
UNION ALL SELECT 'title_ratings', 'average_rating', tconst, average_rating
FROM title_ratings WHERE average_rating NOT BETWEEN 0 AND 10
UNION ALL SELECT 'title_ratings', 'num_votes', tconst, num_votes
FROM title_ratings WHERE num_votes < 0
