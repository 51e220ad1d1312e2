-- Every two people with their number of shared series in each genre.
SELECT genre_nm AS genre, a.sk_person AS person1_id, b.sk_person AS person2_id,
       count(*) AS shared_titles_count, a.primary_name AS person1_name,
       b.primary_name AS person2_name
FROM person_title_genres a JOIN person_title_genres b USING (sk_title, genre_nm)
WHERE a.sk_person < b.sk_person
GROUP BY ALL
