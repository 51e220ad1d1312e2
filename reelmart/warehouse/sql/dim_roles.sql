-- One row per character of a series credit; a repeated credit continues the count.
WITH syntax AS (
    SELECT $$"(?:[^"\\\x00-\x1f]|\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4})*"|$$
        || $$'(?:[^'\\\x00-\x1f]|\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4})*'|null$$ AS element
), credits AS (
    SELECT p.*, s.title_type,
           row_number() OVER (PARTITION BY tconst, ordering_no) - 1 AS copy_no,
           regexp_full_match(
               character_list, format('\s*\[\s*(({0})\s*(,\s*({0})\s*)*)?\]\s*', element)
           ) AS is_list,
           regexp_extract_all(character_list, element) AS tokens
    FROM title_principals p JOIN series s ON tconst = sk_title, syntax
), decoded AS (
    SELECT *, CASE
        WHEN is_list IS NOT TRUE THEN [character_list]
        WHEN len(tokens) = 0 THEN [NULL]
        ELSE [
            if(token = 'null', NULL, json_extract_string(concat('"', array_to_string([
                CASE piece WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE piece END
                FOR piece IN regexp_extract_all(token[2:-2], '\\.|.')
            ], ''), '"'), '$'))
            FOR token IN tokens
        ] END AS played
    FROM credits
), roles AS (
    SELECT *, unnest(played) AS characters,
           (copy_no * len(played) + generate_subscripts(played, 1))::INTEGER AS char_rank
    FROM decoded
)
SELECT concat_ws('_', nconst, tconst, ordering_no, char_rank) AS sk_role, nconst AS sk_person,
       tconst AS sk_title, title_type, category, job, characters, char_rank
FROM roles
