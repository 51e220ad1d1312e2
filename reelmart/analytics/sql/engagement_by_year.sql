-- Votes and mean season rating by release year.
SELECT year, tv_era, count(DISTINCT sk_title) AS series_count,
       sum(total_votes)::BIGINT AS total_votes, avg(avg_rating) AS avg_rating
FROM seasons JOIN dim_time ON year = start_year
GROUP BY ALL
