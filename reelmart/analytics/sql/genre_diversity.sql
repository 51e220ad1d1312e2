-- The twenty people who have worked in most genres.
SELECT row_number() OVER (ORDER BY count(DISTINCT genre_nm) DESC, sk_person)::INTEGER AS rank_no,
       sk_person, primary_name, birth_year, death_year,
       count(DISTINCT genre_nm) AS distinct_genres_count, count(*) AS participation_count
FROM dim_roles JOIN series_genres USING (sk_title) LEFT JOIN dim_person USING (sk_person)
GROUP BY sk_person, primary_name, birth_year, death_year
QUALIFY rank_no <= 20
