-- The twenty people known for most series.
SELECT * FROM known_and_actual WHERE rank_no <= 20
