-- The profile of every bronze column.
SELECT source_name, column_name, count(*) FILTER (NOT is_malformed) AS loaded_rows,
       count(*) FILTER (is_malformed) AS malformed_lines,
       count(*) FILTER (NOT is_malformed AND value IS NULL) AS null_count,
       count(DISTINCT value) FILTER (NOT is_malformed) AS distinct_count
FROM source_columns LEFT JOIN line_fields USING (source_name, column_name)
GROUP BY ALL
