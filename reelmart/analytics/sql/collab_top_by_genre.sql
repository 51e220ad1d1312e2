-- The five strongest pairs of each genre.
SELECT * FROM ranked_genre_pairs WHERE rank_no <= 5
