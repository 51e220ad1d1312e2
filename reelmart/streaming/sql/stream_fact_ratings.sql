-- The rating fact once all ratings have arrived.
SELECT * FROM fact_ratings
