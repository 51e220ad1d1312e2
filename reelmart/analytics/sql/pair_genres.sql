-- Every pair with the genres in which they work together.
SELECT person1_id, person2_id, count(*) AS total_collabs, count(DISTINCT genre) AS num_genres,
       string_agg(genre, ',' ORDER BY genre) AS genres, person1_name, person2_name
FROM collab_pairs
GROUP BY ALL
