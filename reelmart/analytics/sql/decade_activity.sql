-- Participants and participations in each decade.
SELECT decade, count(DISTINCT sk_person) AS unique_participants, count(*) AS total_participations,
       round((total_participations / unique_participants)::DECIMAL(28, 10), 2)::DOUBLE
           AS avg_participations_per_person
FROM dated_participations
GROUP BY decade
