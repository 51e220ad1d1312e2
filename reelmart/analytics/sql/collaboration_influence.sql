-- Ten iterations of PageRank over the pairs, weighted by shared series.
WITH RECURSIVE links AS (
    SELECT unnest([person1_id, person2_id]) AS sk_person,
           unnest([person2_id, person1_id]) AS partner, shared_titles_count AS weight
    FROM series_pairs
), people AS (
    SELECT sk_person, count(*) AS partners, sum(weight)::BIGINT AS strength, count(*) OVER () AS n
    FROM links GROUP BY sk_person
), scores(iteration, sk_person, score) AS (
    SELECT 0, sk_person, 1 / n FROM people
    UNION ALL
    SELECT iteration + 1, partner, 0.15::DOUBLE / max(n) + 0.85 * sum(score * weight / strength)
    FROM scores JOIN links USING (sk_person) JOIN people USING (sk_person)
    WHERE iteration < 10
    GROUP BY iteration, partner
)
SELECT sk_person, partners, strength, score
FROM scores JOIN people USING (sk_person)
WHERE iteration = 10
