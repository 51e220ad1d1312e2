-- One row per data line and declared column: its typed value as text, and the line's soundness.
WITH cut AS (
    SELECT *, string_split(line_text, chr(9)) AS fields, nullif(fields[place], '\N') AS field
    FROM dump_lines JOIN source_columns USING (source_name)
    WHERE line_no != 1
), typed AS (
    SELECT *, CASE
        WHEN kind = 'string' THEN field
        WHEN kind = 'int' AND regexp_full_match(field, '-?[0-9]+')
            THEN TRY_CAST(field AS INTEGER)::VARCHAR
        WHEN kind = 'decimal' AND regexp_full_match(field, '-?[0-9]{1,2}(\.[0-9])?')
            THEN TRY_CAST(field AS DECIMAL(3, 1))::VARCHAR END AS value
    FROM cut
)
SELECT * EXCLUDE (fields),
       bool_or(len(fields) != width OR (field IS NOT NULL AND value IS NULL))
           OVER (PARTITION BY line_id) AS is_malformed
FROM typed
