-- Each person's busiest, first and last decade.
SELECT sk_person, first(decade ORDER BY n DESC, decade) AS peak_decade,
       max(n) AS participations_in_decade, min(decade) AS first_decade,
       max(decade) AS last_decade, max(decade) - min(decade) AS career_span
FROM (SELECT sk_person, decade, count(*) AS n FROM dated_participations GROUP BY ALL)
GROUP BY sk_person
