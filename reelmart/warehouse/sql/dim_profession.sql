-- The professions of all people, numbered in name order.
SELECT profession_nm, 'prf_' || row_number() OVER (ORDER BY profession_nm) AS sk_profession
FROM person_professions
GROUP BY profession_nm
