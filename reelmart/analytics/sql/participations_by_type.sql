-- The participations of each title type.
SELECT title_type, count(*) AS participations FROM dim_roles GROUP BY ALL
