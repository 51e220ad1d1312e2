-- Each genre's share of the votes by release year.
SELECT start_year AS year, genre_nm, sum(votes_once)::BIGINT AS corrected_votes,
       corrected_votes / nullif(sum(corrected_votes) OVER (PARTITION BY start_year), 0)
           AS vote_share,
       row_number() OVER (PARTITION BY start_year ORDER BY corrected_votes DESC, genre_nm)::INTEGER
           AS rank_no
FROM rating_rows_by_episode JOIN series_genres USING (sk_title)
GROUP BY start_year, genre_nm
