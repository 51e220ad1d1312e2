-- Each season's measures, once for every genre of its series.
SELECT sk_title, sk_season_id, sk_time, sk_genre, num_episodes, total_runtime_min, total_votes,
       COLUMNS(['avg_rating', 'rating_max', 'rating_min', 'stddev_rating'])::DOUBLE
FROM seasons JOIN bridge_genres USING (sk_title) JOIN dim_time ON year = start_year
