-- The trend of a series' rating on its number of episodes, overall and per genre.
WITH points AS (
    SELECT 'all' AS scope, unique_episodes AS x, avg_rating AS y FROM series_rating_measures
    UNION ALL
    SELECT 'genre:' || genre_nm, unique_episodes, avg_rating
    FROM series_rating_measures JOIN series_genres USING (sk_title)
)
SELECT scope, count(*) AS series_count,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM points
GROUP BY scope
