-- Each person with each of their professions.
SELECT DISTINCT nconst AS sk_person, unnest(string_split(primary_profession, ',')) AS profession_nm
FROM name_basics
