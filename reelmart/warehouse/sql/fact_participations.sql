-- One row per role, with names and group keys.
SELECT sk_person, primary_name, sk_title, title_type, primary_title, runtime_minutes,
       sk_genre_group, sk_role, category, job, characters, sk_profession_group,
       sk_kwn_title_group, 1 AS participation_count
FROM dim_roles
JOIN dim_title USING (sk_title, title_type)
LEFT JOIN dim_person USING (sk_person)
LEFT JOIN bridge_kwn_titles USING (sk_title, sk_person)
