-- People with a profession who are credited on a series, numbered among all with a profession.
SELECT nconst AS sk_person, primary_name, birth_year, death_year,
       'p_grp_' || row_number() OVER (ORDER BY nconst) AS sk_profession_group
FROM name_basics
WHERE primary_profession IS NOT NULL
QUALIFY nconst IN (SELECT f.sk_person FROM dim_filter f)
