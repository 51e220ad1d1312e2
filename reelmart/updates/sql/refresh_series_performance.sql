-- The season snapshot over the current ratings, marking the seasons that had an update.
WITH measured AS (
    SELECT sk_title || '_s' || sk_season AS sk_season_id,
           coalesce(sum(num_votes), 0)::BIGINT AS total_votes,
           round(avg(average_rating::DECIMAL(3, 1))::DECIMAL(18, 12), 1)::DOUBLE AS avg_rating,
           max(average_rating) AS rating_max, min(average_rating) AS rating_min,
           round(stddev_samp(average_rating)::DECIMAL(18, 12), 2)::DOUBLE AS stddev_rating,
           count(dump_date) > 0 AS refreshed
    FROM dim_episode LEFT JOIN upsert_ratings ON tconst = sk_episode
    GROUP BY ALL
)
SELECT sk_title, sk_season_id, sk_time, sk_genre, num_episodes, total_runtime_min,
       m.* EXCLUDE (sk_season_id)
FROM fact_series_performance JOIN measured m USING (sk_season_id)
