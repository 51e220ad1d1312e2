-- The ten busiest specialists and the ten busiest generalists.
WITH profiled AS (
    SELECT *, avg(num_genres) OVER () AS overall_avg_genres,
           CASE WHEN num_genres <= 2 THEN 'specialist'
                WHEN num_genres > 10 THEN 'generalist' END AS profile
    FROM genre_concentration
)
SELECT profile,
       row_number() OVER (PARTITION BY profile ORDER BY participation_count DESC, sk_person)
           ::INTEGER AS rank_no,
       sk_person, primary_name AS person_name, num_genres, participation_count,
       participation_count / num_genres AS intensity, overall_avg_genres
FROM profiled LEFT JOIN dim_person USING (sk_person)
WHERE profile IS NOT NULL
QUALIFY rank_no <= 10
