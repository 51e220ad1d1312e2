-- Each distinct person, series and genre.
SELECT sk_person, sk_title, genre_nm, primary_name
FROM dim_filter JOIN series_genres USING (sk_title) LEFT JOIN dim_person USING (sk_person)
