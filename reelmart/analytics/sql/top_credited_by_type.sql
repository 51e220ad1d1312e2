-- The ten most credited people in films and in television series of any year.
WITH counted AS (
    SELECT title_type, nconst, count(DISTINCT (tconst, ordering_no)) AS credit_count,
           count(DISTINCT tconst) AS title_count
    FROM title_principals JOIN title_basics USING (tconst)
    WHERE title_type IN ('movie', 'tvSeries')
    GROUP BY ALL
)
SELECT title_type,
       row_number() OVER (PARTITION BY title_type ORDER BY credit_count DESC, nconst)::INTEGER
           AS rank_no,
       nconst AS sk_person, credit_count, title_count, primary_name
FROM counted LEFT JOIN name_basics USING (nconst)
QUALIFY rank_no <= 10
