-- The pairs who work together in more than one genre.
SELECT * FROM pair_genres WHERE num_genres > 1
