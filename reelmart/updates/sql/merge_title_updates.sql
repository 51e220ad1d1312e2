-- The title table after all inserts, changes and withdrawals.
SELECT *, NULL::DATE AS dump_date FROM title_basics ANTI JOIN title_updates USING (tconst)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, received_at, is_deleted) FROM last_title_updates WHERE NOT is_deleted
