-- The ten best-rated people of each profession whose episodes drew at least 100,000 votes.
WITH people AS (
    SELECT sk_profession, sk_person, sum(tenths) / (10 * count(*)) AS avg_rating,
           list_sum([pair[2] FOR pair IN list(DISTINCT (sk_episode, num_votes))])::BIGINT
               AS corrected_votes,
           count(DISTINCT sk_episode) AS unique_episodes
    FROM rating_rows
    GROUP BY sk_profession, sk_person
)
SELECT profession_nm,
       row_number() OVER (PARTITION BY profession_nm ORDER BY avg_rating DESC, sk_person)::INTEGER
           AS rank_no,
       sk_person, primary_name, avg_rating, corrected_votes, unique_episodes
FROM people JOIN dim_profession USING (sk_profession) LEFT JOIN dim_person USING (sk_person)
WHERE corrected_votes >= 100000
QUALIFY rank_no <= 10
