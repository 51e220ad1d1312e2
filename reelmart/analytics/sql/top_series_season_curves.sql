-- The season-by-season rating of the fifty most voted series.
SELECT rank_no AS series_rank, sk_title, s.primary_title, sk_season,
       s.avg_rating::DOUBLE AS avg_rating,
       (s.avg_rating - lag(s.avg_rating) OVER (PARTITION BY sk_title ORDER BY sk_season))::DOUBLE
           AS rating_change
FROM seasons s JOIN series_by_votes USING (sk_title)
WHERE rank_no <= 50
