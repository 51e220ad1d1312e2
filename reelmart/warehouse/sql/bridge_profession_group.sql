-- The weighted links between series participants and professions.
SELECT sk_person, sk_profession, sk_profession_group,
       1 / count(*) OVER (PARTITION BY sk_person) AS weight_factor_prf
FROM person_professions JOIN dim_profession USING (profession_nm) JOIN dim_person USING (sk_person)
