-- Each credit once.
SELECT DISTINCT * FROM title_principals
