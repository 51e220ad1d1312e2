-- The true numbers of people and episodes that the reach estimates stand for.
SELECT genre_nm, start_year AS year, count(*) AS fact_rows, count(DISTINCT sk_person) AS people,
       count(DISTINCT sk_episode) AS episodes
FROM rating_rows JOIN series_genres USING (sk_title)
GROUP BY ALL
