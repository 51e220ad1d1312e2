-- Rating level and spread by a series' number of seasons.
SELECT CASE WHEN n = 1 THEN 'mini' WHEN n < 4 THEN 'short' WHEN n < 7 THEN 'medium'
            ELSE 'long' END AS longevity,
       count(DISTINCT sk_title) AS series_count, count(*) AS seasons,
       avg(avg_rating) AS avg_rating, avg(stddev_rating) AS avg_stddev
FROM (SELECT *, count(*) OVER (PARTITION BY sk_title) AS n FROM seasons)
GROUP BY ALL
