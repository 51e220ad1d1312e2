-- The rating fact with its episode and series, and the rating as a whole number of tenths.
SELECT *, round(average_rating * 10)::INTEGER AS tenths
FROM fact_ratings JOIN dim_episode USING (sk_episode) JOIN series USING (sk_title)
