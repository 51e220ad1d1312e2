-- The sorted votes of each genre's episodes, from which the vote quantiles are estimated.
SELECT genre_nm, list(num_votes ORDER BY num_votes) AS votes
FROM dim_episode JOIN title_ratings ON tconst = sk_episode JOIN series_genres USING (sk_title)
GROUP BY genre_nm
