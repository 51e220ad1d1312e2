-- The labelled edges of the network and bar charts.
WITH edges AS (
    SELECT * FROM ranked_genre_pairs JOIN (
        SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) AS genre_rank
        FROM collab_pairs GROUP BY genre
    ) USING (genre)
)
SELECT 'network' AS chart, genre, rank_no, person1_id, person2_id, shared_titles_count,
       if(person1_name != '', person1_name, 'ID:' || person1_id) AS person1_label,
       if(person2_name != '', person2_name, 'ID:' || person2_id) AS person2_label
FROM edges WHERE genre_rank <= 4 AND rank_no <= 15
UNION ALL
SELECT 'bars', genre, rank_no, person1_id, person2_id, shared_titles_count,
       if(person1_name != '', left(person1_name, 15), 'Unknown'),
       if(person2_name != '', left(person2_name, 15), 'Unknown')
FROM edges WHERE genre_rank <= 6 AND rank_no <= 8
