-- Everyone who is known for a series, ranked by how many, with their participations.
SELECT row_number() OVER (ORDER BY known_title_count DESC, sk_person)::INTEGER AS rank_no,
       sk_person, primary_name, known_title_count, actual_participation_count
FROM (SELECT sk_person, count(*) AS known_title_count FROM bridge_kwn_titles GROUP BY ALL)
JOIN (SELECT sk_person, count(*) AS actual_participation_count FROM dim_roles GROUP BY ALL)
    USING (sk_person)
LEFT JOIN dim_person USING (sk_person)
