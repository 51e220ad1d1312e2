-- The ten most common role categories.
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS rank_no, category,
       count(*) AS participations
FROM dim_roles
WHERE category IS NOT NULL
GROUP BY category
QUALIFY rank_no <= 10
