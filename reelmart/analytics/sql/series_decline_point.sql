-- Each series' peak, and the first episode from which all stay at least 0.2 below it.
WITH ordered AS (
    SELECT *, row_number() OVER airing AS place,
           max(average_rating) OVER (PARTITION BY sk_title) AS best,
           max(average_rating) OVER (airing ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
               AS best_to_come
    FROM dim_episode JOIN title_ratings ON tconst = sk_episode
    WHERE num_votes > 50000 AND sk_season IS NOT NULL AND episode_num IS NOT NULL
    WINDOW airing AS (PARTITION BY sk_title ORDER BY sk_season, episode_num, sk_episode)
), peaks AS (
    SELECT DISTINCT ON (sk_title) * FROM ordered WHERE average_rating = best ORDER BY place
), declines AS (
    SELECT DISTINCT ON (sk_title) * FROM ordered WHERE best_to_come <= best - 0.2 ORDER BY place
)
SELECT sk_title, p.sk_episode AS peak_episode, p.average_rating::DOUBLE AS peak_rating,
       d.sk_episode AS decline_episode, d.sk_season AS decline_season,
       d.episode_num AS decline_episode_num, d.average_rating::DOUBLE AS decline_rating
FROM peaks p LEFT JOIN declines d USING (sk_title)
