-- Rating level and spread by a season's number of episodes.
SELECT CASE WHEN num_episodes < 6 THEN 'very short' WHEN num_episodes < 11 THEN 'short'
            WHEN num_episodes < 20 THEN 'medium' ELSE 'long' END AS season_length,
       count(*) AS seasons, avg(avg_rating) AS avg_rating, avg(stddev_rating) AS avg_stddev
FROM seasons
GROUP BY ALL
