-- Each series' sharpest fall from one rated season to the next.
WITH steps AS (
    SELECT sk_title, primary_title, lag(sk_season) OVER earlier AS from_season,
           sk_season AS to_season, lag(avg_rating) OVER earlier::DOUBLE AS from_rating,
           avg_rating::DOUBLE AS to_rating,
           (lag(avg_rating) OVER earlier - avg_rating)::DOUBLE AS rating_drop
    FROM seasons
    WHERE avg_rating IS NOT NULL
    WINDOW earlier AS (PARTITION BY sk_title ORDER BY sk_season)
)
SELECT * FROM steps
WHERE rating_drop > 0
QUALIFY row_number() OVER (PARTITION BY sk_title ORDER BY rating_drop DESC, to_season) = 1
