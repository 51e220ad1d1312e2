-- The ten people with most series in each genre.
SELECT genre_nm,
       row_number() OVER (PARTITION BY genre_nm ORDER BY count(*) DESC, sk_person)::INTEGER
           AS rank_no,
       sk_person, primary_name, count(*) AS title_count
FROM person_title_genres
GROUP BY genre_nm, sk_person, primary_name
QUALIFY rank_no <= 10
