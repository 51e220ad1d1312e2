-- Each numbered season of a credited series with genres that starts by 2030, with its measures.
SELECT s.sk_title, s.primary_title, s.start_year, sk_season,
       s.sk_title || '_s' || sk_season AS sk_season_id,
       count(*) AS num_episodes,
       coalesce(sum(own.runtime_minutes), 0)::BIGINT AS total_runtime_min,
       coalesce(sum(num_votes), 0)::BIGINT AS total_votes,
       round(avg(average_rating)::DECIMAL(18, 12), 1) AS avg_rating,
       max(average_rating) AS rating_max,
       min(average_rating) AS rating_min,
       round(stddev_samp(average_rating)::DECIMAL(18, 12), 2) AS stddev_rating
FROM dim_episode
JOIN series s USING (sk_title)
LEFT JOIN typed_titles own ON own.tconst = sk_episode
LEFT JOIN title_ratings r ON r.tconst = sk_episode
WHERE sk_season IS NOT NULL AND s.genres IS NOT NULL AND s.start_year <= 2030
GROUP BY ALL
