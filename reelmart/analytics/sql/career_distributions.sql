-- People by career span and by peak decade.
SELECT 'career_span' AS measure_name, career_span AS measure_value, count(*) AS people
FROM careers GROUP BY career_span
UNION ALL
SELECT 'peak_decade', peak_decade, count(*) FROM careers GROUP BY peak_decade
