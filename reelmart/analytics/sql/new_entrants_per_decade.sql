-- People by the decade of their first series.
SELECT entry_decade, count(*) AS new_entrants
FROM (SELECT min(decade) AS entry_decade FROM dated_participations GROUP BY sk_person)
GROUP BY ALL
