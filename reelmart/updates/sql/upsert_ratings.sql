-- The rating table after all later exports.
SELECT DISTINCT ON (tconst) tconst, average_rating::DOUBLE AS average_rating, num_votes, dump_date
FROM (SELECT * FROM title_ratings UNION ALL BY NAME SELECT * FROM rating_updates)
ORDER BY dump_date DESC NULLS LAST, update_id DESC
