-- Series launched and people credited on them, by year.
SELECT start_year AS year, count(DISTINCT sk_title) AS series_count,
       count(DISTINCT sk_person) AS unique_participants
FROM series LEFT JOIN dim_filter USING (sk_title)
GROUP BY ALL
