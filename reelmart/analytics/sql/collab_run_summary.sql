-- The size of the genre networks.
SELECT count(DISTINCT genre) AS genres, count(*) AS genre_pairs,
       coalesce(sum(shared_titles_count), 0)::BIGINT AS collaborations,
       (SELECT count(DISTINCT sk_person) FROM dim_filter) AS participants
FROM collab_pairs
