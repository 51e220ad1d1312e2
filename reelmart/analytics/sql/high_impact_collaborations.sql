-- The pairs whose shared episodes drew at least 100,000 votes.
WITH credited AS (
    SELECT DISTINCT sk_episode, sk_title, sk_person, average_rating, num_votes FROM rating_rows
)
SELECT a.sk_person AS person1_id, b.sk_person AS person2_id, count(*) AS shared_episodes,
       count(DISTINCT a.sk_title) AS shared_series, sum(a.num_votes)::BIGINT AS corrected_votes,
       avg(a.average_rating) AS avg_rating
FROM credited a JOIN credited b USING (sk_episode)
WHERE a.sk_person < b.sk_person
GROUP BY ALL
HAVING corrected_votes >= 100000
