-- The size and control total of each output of the collaboration report.
WITH outputs(output_name, file_format, row_count, total) AS (
    SELECT 'top_collaborations_by_genre', 'parquet', count(*), sum(shared_titles_count)
    FROM collab_top_by_genre
    UNION ALL SELECT 'genre_specialization', 'parquet', count(*), sum(participation_count)
    FROM genre_specialization
    UNION ALL SELECT 'participation_intensity', 'parquet', count(*), sum(total_titles)
    FROM participation_intensity
    UNION ALL SELECT 'collaborations_by_genre', 'csv', count(*), sum(shared_titles_count)
    FROM collab_pairs
    UNION ALL SELECT 'genre_collaboration_stats', 'csv', count(*), sum(pairs_count)
    FROM collab_genre_stats
    UNION ALL SELECT 'person_collaboration_summary', 'csv', count(*), sum(total_collab_strength)
    FROM prolific_collaborators
    UNION ALL SELECT 'top_collaboration_pairs', 'csv', count(*), sum(total_collabs)
    FROM pair_genres
)
SELECT * EXCLUDE (total), coalesce(total, 0)::BIGINT AS control_total,
       (SELECT count(DISTINCT sk_person) FROM dim_filter) AS participants
FROM outputs
