-- The five-number summary of strength for the eight genres with most pairs.
SELECT genre, count(*) AS pairs_count, min(shared_titles_count) AS min_shared,
       quantile_cont(shared_titles_count, 0.25) AS q1_shared,
       quantile_cont(shared_titles_count, 0.5) AS median_shared,
       quantile_cont(shared_titles_count, 0.75) AS q3_shared,
       max(shared_titles_count) AS max_shared
FROM collab_pairs
GROUP BY genre
ORDER BY pairs_count DESC, genre
LIMIT 8
