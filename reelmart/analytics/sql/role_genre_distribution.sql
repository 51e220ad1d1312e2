-- Participations by role category and genre.
SELECT category, genre_nm, count(*) AS participations
FROM dim_roles JOIN series_genres USING (sk_title)
WHERE category IS NOT NULL
GROUP BY ALL
