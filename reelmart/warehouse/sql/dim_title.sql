-- The series. Those with genres are numbered, and the credited ones show their number.
SELECT sk_title, title_type, primary_title, original_title, start_year, end_year, runtime_minutes,
       CASE WHEN is_credited AND genres IS NOT NULL
            THEN 'g_grp_' || count(genres) OVER (ORDER BY sk_title) END AS sk_genre_group
FROM series
