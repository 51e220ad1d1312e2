-- Each genre's mean rating, corrected votes and production volume.
SELECT genre_nm, avg(average_rating) AS avg_rating, sum(votes_once)::BIGINT AS corrected_votes,
       count(DISTINCT sk_episode) AS unique_episodes, count(DISTINCT sk_title) AS series_count
FROM rating_rows_by_episode JOIN series_genres USING (sk_title)
GROUP BY genre_nm
