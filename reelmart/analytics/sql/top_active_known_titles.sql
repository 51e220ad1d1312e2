-- The named series that the ten most active people are known for.
SELECT sk_person, primary_name, birth_year, death_year, total_participations,
       sk_title, title_type, primary_title
FROM top_active_people
JOIN bridge_kwn_titles USING (sk_person)
JOIN series USING (sk_title, title_type)
WHERE primary_title IS NOT NULL
