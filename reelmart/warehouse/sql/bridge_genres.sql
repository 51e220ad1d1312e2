-- The weighted links between credited series and genres.
SELECT sk_title, sk_genre, sk_genre_group,
       1 / count(*) OVER (PARTITION BY sk_title) AS weight_factor_gen
FROM series_genres JOIN dim_genres USING (genre_nm) JOIN dim_title USING (sk_title)
WHERE sk_genre_group IS NOT NULL
