-- The trend of the Herfindahl index on the amount of work, overall and by main genre.
WITH points AS (
    SELECT unnest(['all', 'genre:' || top_genre]) AS scope,
           participation_count AS x, herfindahl AS y
    FROM genre_concentration
)
SELECT scope, count(*) AS people,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM points
GROUP BY scope
