-- The genres of all series, numbered in name order.
SELECT genre_nm, 'gen_' || row_number() OVER (ORDER BY genre_nm) AS sk_genre
FROM series_genres
GROUP BY genre_nm
