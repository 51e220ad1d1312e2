-- Each series with each of its genres.
SELECT DISTINCT sk_title, unnest(string_split(genres, ',')) AS genre_nm
FROM series
