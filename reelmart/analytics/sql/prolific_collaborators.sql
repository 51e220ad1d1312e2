-- Each person's strength and number of pairs over all genres.
SELECT person_id, person_name, sum(shared_titles_count)::BIGINT AS total_collab_strength,
       count(*) AS num_unique_pairs
FROM (
    SELECT unnest([person1_id, person2_id]) AS person_id,
           unnest([person1_name, person2_name]) AS person_name, shared_titles_count
    FROM collab_pairs
)
GROUP BY ALL
