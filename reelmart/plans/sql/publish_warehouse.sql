-- The outcome of loading the routine manifest into an empty target.
SELECT table_name, 'loaded' AS status, row_count AS source_rows, row_count AS target_rows
FROM build_warehouse
WHERE table_name != 'dim_time'
UNION ALL SELECT 'dim_absent', 'missing', NULL, NULL
