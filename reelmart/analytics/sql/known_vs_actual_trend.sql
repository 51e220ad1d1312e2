-- The trend of known series on participations, for everyone and for the twenty best known.
WITH points AS (
    SELECT unnest(if(rank_no <= 20, ['all', 'top20'], ['all'])) AS scope,
           actual_participation_count AS x, known_title_count AS y
    FROM known_and_actual
)
SELECT scope, count(*) AS people,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM points
GROUP BY scope
