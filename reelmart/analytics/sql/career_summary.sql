-- The mean, median and longest span and the most common peak decade.
SELECT count(*) AS people, avg(career_span) AS avg_span, median(career_span) AS median_span,
       max(career_span) AS max_span,
       (SELECT peak_decade FROM careers GROUP BY ALL ORDER BY count(*) DESC, peak_decade LIMIT 1)
           AS modal_peak_decade
FROM careers
