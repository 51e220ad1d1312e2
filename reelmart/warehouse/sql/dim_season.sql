-- Each credited series with each of its season numbers.
SELECT DISTINCT sk_title || '_s' || sk_season AS sk_season_id, sk_title, sk_season
FROM dim_episode
WHERE sk_season IS NOT NULL
