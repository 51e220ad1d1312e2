-- Each series with each person who is credited on it.
SELECT DISTINCT sk_title, title_type, is_adult, nconst AS sk_person
FROM series JOIN title_principals ON tconst = sk_title
