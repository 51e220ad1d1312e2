-- The snapshot's additive measures, allocated to genres by the bridge weights.
SELECT genre_nm, sum(total_votes)::BIGINT AS unweighted_votes,
       sum(total_votes * weight_factor_gen) AS weighted_votes,
       sum(num_episodes * weight_factor_gen) AS weighted_episodes,
       sum(total_runtime_min * weight_factor_gen) AS weighted_runtime_min
FROM fact_series_performance
JOIN bridge_genres USING (sk_title, sk_genre)
JOIN dim_genres USING (sk_genre)
GROUP BY genre_nm
