-- The refused lines, each with the first reason that applies.
WITH numbered AS (
    SELECT *,
           TRY_CAST(regexp_extract(value, '^ *([+-]?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INTEGER) AS n
    FROM line_fields
), judged AS (
    SELECT line_id, source_name, line_text, list(value ORDER BY place) FILTER (is_key) AS key,
           CASE WHEN bool_or(is_malformed) THEN 'malformed'
                WHEN bool_or(is_required AND value IS NULL) THEN 'null'
                WHEN bool_or(CASE
                    WHEN column_name IN ('runtime_minutes', 'season_number', 'episode_number')
                        THEN n < 1
                    WHEN column_name = 'average_rating' THEN value::DOUBLE NOT BETWEEN 0 AND 10
                    WHEN column_name = 'num_votes' THEN value::INTEGER < 0 END) THEN 'check'
           END AS fault
    FROM numbered
    GROUP BY line_id, source_name, line_text
)
SELECT line_id, source_name, line_text, coalesce(fault, 'duplicate') AS reason
FROM judged
QUALIFY fault IS NOT NULL OR line_id > min(line_id) OVER (PARTITION BY source_name, key, fault)
