-- The pair counts once all credits have arrived.
SELECT * FROM series_pairs
