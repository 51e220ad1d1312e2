-- The published person dimension after a replace, an append, a refused and a limited write.
WITH steps(step_no, write_mode, succeeded, copies, row_limit) AS (VALUES
    (1, 'replace', true, 1, NULL), (2, 'append', true, 2, NULL),
    (3, 'fail', false, 2, NULL), (4, 'replace', true, 1, 100000)
), people AS (
    SELECT sk_person, row_number() OVER (ORDER BY sk_person) AS place FROM dim_person
)
SELECT step_no, write_mode, 'dim_person' AS table_name, succeeded,
       copies * count(sk_person) AS row_count, count(sk_person) AS distinct_people,
       max(sk_person) AS max_sk_person
FROM steps LEFT JOIN people ON place <= coalesce(row_limit, place)
GROUP BY step_no, write_mode, succeeded, copies
