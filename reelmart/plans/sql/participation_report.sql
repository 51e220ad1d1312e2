-- The size and control total of each output of the participation report.
WITH outputs(output_name, row_count, total) AS (
    SELECT 'active_film_participants', count(*), sum(total_participations)
    FROM top_active_known_titles
    UNION ALL SELECT 'long_runtime_title', count(*), sum(total_runtime_minutes)
    FROM runtime_leaders
    UNION ALL SELECT 'strongest_collaborations', count(*), sum(shared_titles_count)
    FROM strongest_collaborations
    UNION ALL SELECT 'decades_participant_activity', count(*), sum(total_participations)
    FROM decade_activity
    UNION ALL SELECT 'new_entrants_per_decade', count(*), sum(new_entrants)
    FROM new_entrants_per_decade
    UNION ALL SELECT 'career_peak_by_decade', count(*), sum(participations_in_decade)
    FROM career_peak
)
SELECT * EXCLUDE (total), coalesce(total, 0)::BIGINT AS control_total
FROM outputs
