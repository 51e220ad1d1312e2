-- The size and control total of each output of the market report.
WITH outputs(output_name, row_count, total) AS (
    SELECT 'season_rating_trend', count(*), sum(rated_seasons)
    FROM season_rating_trend
    UNION ALL SELECT 'genre_year_heatmap', count(*), sum(seasons)
    FROM genre_year_heatmap
    UNION ALL SELECT 'consistency_by_longevity', count(*), sum(series_count)
    FROM consistency_by_longevity
    UNION ALL SELECT 'engagement_by_year', count(*), sum(total_votes)
    FROM engagement_by_year
    UNION ALL SELECT 'top_voted_series', count(*), sum(total_votes)
    FROM top_voted_series
    UNION ALL SELECT 'season_length_impact', count(*), sum(seasons)
    FROM season_length_impact
    UNION ALL SELECT 'rating_by_genre', count(*), sum(unique_episodes)
    FROM rating_by_genre
    UNION ALL SELECT 'genre_vote_share', count(*), sum(corrected_votes)
    FROM genre_vote_share
    UNION ALL SELECT 'top_rated_people', count(*), sum(corrected_votes)
    FROM top_rated_people
    UNION ALL SELECT 'episode_fatigue', count(*), sum(unique_episodes)
    FROM episode_fatigue
)
SELECT * EXCLUDE (total), coalesce(total, 0)::BIGINT AS control_total
FROM outputs
