-- Each title's update for the latest day, the last to arrive among several.
SELECT DISTINCT ON (tconst) * FROM title_updates ORDER BY dump_date DESC, update_id DESC
