-- The connected components of the pairs who share at least two series: the smallest id spreads.
WITH RECURSIVE links AS (
    SELECT unnest([person1_id, person2_id]) AS sk_person,
           unnest([person2_id, person1_id]) AS partner
    FROM series_pairs
    WHERE shared_titles_count >= 2
), labels(sk_person, cluster_id) USING KEY (sk_person) AS (
    SELECT DISTINCT sk_person, sk_person FROM links
    UNION ALL
    SELECT partner, min(changed.cluster_id)
    FROM labels changed
    JOIN links USING (sk_person)
    JOIN recurring.labels held ON held.sk_person = partner
    WHERE changed.cluster_id < held.cluster_id
    GROUP BY partner
)
SELECT sk_person, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, link_count
FROM labels
JOIN (SELECT sk_person, count(*) AS link_count FROM links GROUP BY ALL) USING (sk_person)
