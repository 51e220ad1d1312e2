-- The pairs of each genre from the strongest down.
SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY shared_titles_count DESC, person1_id, person2_id
       )::INTEGER AS rank_no,
       * EXCLUDE (genre)
FROM collab_pairs
