-- Each series' re-rated episodes by month, by every episode's last update of that month.
WITH winners AS (
    SELECT DISTINCT ON (tconst, month_start) *, date_trunc('month', dump_date)::DATE AS month_start
    FROM rating_updates JOIN dim_episode ON sk_episode = tconst
    ORDER BY dump_date DESC, update_id DESC
)
SELECT sk_title, month_start, count(*) AS episodes_updated, sum(num_votes)::BIGINT AS total_votes,
       avg(average_rating) AS avg_rating
FROM winners
GROUP BY ALL
