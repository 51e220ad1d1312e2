-- The ten people with most participations in each title type.
SELECT title_type,
       row_number() OVER (PARTITION BY title_type ORDER BY count(*) DESC, sk_person)::INTEGER
           AS rank_no,
       sk_person, count(*) AS total_participations,
       sum(count(*)) OVER (PARTITION BY title_type)::BIGINT AS type_participations,
       primary_name, birth_year, death_year
FROM dim_roles LEFT JOIN dim_person USING (sk_person)
GROUP BY title_type, sk_person, primary_name, birth_year, death_year
QUALIFY rank_no <= 10
