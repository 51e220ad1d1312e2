-- Each person's series, genres and series per genre.
SELECT sk_person, primary_name AS person_name, count(DISTINCT sk_title) AS total_titles,
       count(DISTINCT genre_nm) AS unique_genres,
       total_titles / unique_genres AS avg_titles_per_genre
FROM person_title_genres
GROUP BY sk_person, primary_name
