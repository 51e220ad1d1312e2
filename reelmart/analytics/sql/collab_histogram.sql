-- The pairs of all genres in thirty equally wide bins of strength.
WITH bounds AS (
    SELECT min(shared_titles_count) AS least_shared, max(shared_titles_count) AS most_shared,
           if(least_shared = most_shared, 0.5, 0) AS margin,
           least_shared - margin AS low, most_shared + margin AS high
    FROM collab_pairs
    HAVING count(*) > 0
), bins AS (
    SELECT bin_no, 30 * low + (bin_no - 1) * (high - low) AS from_30th,
           30 * low + bin_no * (high - low) AS to_30th
    FROM bounds, generate_series(1, 30) numbers(bin_no)
)
SELECT bin_no::INTEGER AS bin_no, from_30th::DOUBLE / 30 AS lower_edge,
       to_30th::DOUBLE / 30 AS upper_edge,
       (SELECT count(*) FROM collab_pairs
        WHERE 30 * shared_titles_count >= from_30th
          AND (30 * shared_titles_count < to_30th OR bin_no = 30)) AS pairs_count
FROM bins
