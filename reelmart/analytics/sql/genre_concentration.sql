-- Each person's Herfindahl index over genres.
SELECT sk_person, count(*) AS num_genres, sum(n)::BIGINT AS participation_count,
       sum(n * n) / (sum(n) * sum(n)) AS herfindahl,
       first(genre_nm ORDER BY n DESC, genre_nm) AS top_genre
FROM (SELECT sk_person, genre_nm, count(*) AS n FROM person_title_genres GROUP BY ALL)
GROUP BY sk_person
