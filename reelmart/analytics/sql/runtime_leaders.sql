-- The twenty people with most runtime, each with their longest series.
WITH totals AS (
    SELECT sk_person, coalesce(sum(runtime_minutes), 0)::BIGINT AS total_runtime_minutes,
           count(*) AS participation_count,
           first(sk_title ORDER BY runtime_minutes DESC NULLS LAST, sk_title) AS sk_title
    FROM fact_participations
    GROUP BY sk_person
)
SELECT row_number() OVER (ORDER BY total_runtime_minutes DESC, sk_person)::INTEGER AS rank_no,
       sk_person, primary_name, birth_year, death_year, total_runtime_minutes,
       participation_count, sk_title, primary_title, runtime_minutes
FROM totals JOIN series USING (sk_title) LEFT JOIN dim_person USING (sk_person)
QUALIFY rank_no <= 20
