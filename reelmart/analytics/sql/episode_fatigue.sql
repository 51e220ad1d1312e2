-- The mean rating of heavily voted episodes by episode number.
SELECT episode_num, count(DISTINCT sk_episode) AS unique_episodes,
       sum(tenths) / (10 * count(*)) AS avg_rating,
       avg_rating - lag(avg_rating) OVER (ORDER BY episode_num) AS change_from_previous,
       max(avg_rating) OVER () - avg_rating AS drop_from_peak
FROM rating_rows
WHERE num_votes > 50000 AND episode_num IS NOT NULL
GROUP BY episode_num
