-- The mean rating by season number up to twenty, with its linear trend.
WITH means AS (
    SELECT sk_season, count(*) AS rated_seasons, avg(avg_rating) AS mean
    FROM seasons WHERE avg_rating IS NOT NULL AND sk_season <= 20 GROUP BY sk_season
)
SELECT sk_season, rated_seasons, mean AS avg_rating,
       if(count(*) OVER () > 1, regr_slope(mean, sk_season) OVER (), NULL) AS trend_slope,
       if(count(*) OVER () > 1, regr_intercept(mean, sk_season) OVER (), NULL) AS trend_intercept
FROM means
