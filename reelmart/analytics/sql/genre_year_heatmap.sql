-- The mean season rating by release year and genre, marking the five largest genres.
WITH cells AS (
    SELECT start_year AS year, genre_nm, count(*) AS seasons, avg(avg_rating) AS avg_rating
    FROM seasons JOIN series_genres USING (sk_title)
    WHERE start_year <= 2021
    GROUP BY ALL
)
SELECT *, genre_nm IN (
    SELECT genre_nm FROM cells GROUP BY genre_nm ORDER BY sum(seasons) DESC, genre_nm LIMIT 5
) AS is_top_genre
FROM cells
