-- Each participation with the year and decade in which its series started.
SELECT sk_person, sk_title, start_year, start_year // 10 * 10 AS decade
FROM dim_roles JOIN series USING (sk_title)
