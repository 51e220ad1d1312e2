-- Each genre's share of a decade's series, its mean season rating and its rank.
WITH dated AS (
    SELECT *, start_year // 10 * 10 AS decade,
           count(DISTINCT sk_title) OVER (PARTITION BY start_year // 10) AS decade_series
    FROM seasons JOIN series_genres USING (sk_title)
)
SELECT decade, genre_nm, count(DISTINCT sk_title) AS series_count,
       series_count / max(decade_series) AS series_share, avg(avg_rating) AS avg_rating,
       row_number() OVER (PARTITION BY decade ORDER BY series_count DESC, genre_nm)::INTEGER
           AS rank_no
FROM dated
GROUP BY decade, genre_nm
