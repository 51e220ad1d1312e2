-- Each genre's most common role category and its share.
SELECT genre_nm, sum(d.participations)::BIGINT AS participations,
       first(category ORDER BY d.participations DESC, category) AS top_category,
       max(d.participations) AS top_participations,
       100 * max(d.participations) / sum(d.participations) AS top_share_pct
FROM role_genre_distribution d
GROUP BY genre_nm
