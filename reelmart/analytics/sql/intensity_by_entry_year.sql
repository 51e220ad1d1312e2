-- Series per active year, by the year in which people entered.
WITH people AS (
    SELECT min(start_year) AS entry_year, count(*) AS titles,
           max(start_year) - min(start_year) + 1 AS years_active
    FROM dim_filter JOIN series USING (sk_title)
    GROUP BY sk_person
)
SELECT entry_year, count(*) AS people, avg(titles) AS avg_titles,
       avg(years_active) AS avg_years_active, avg(titles / years_active) AS avg_intensity
FROM people
GROUP BY ALL
