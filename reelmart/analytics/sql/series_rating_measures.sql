-- Each series' mean rating, corrected votes and number of episodes.
SELECT sk_title, primary_title, count(*) AS fact_rows, sum(tenths) / (10 * count(*)) AS avg_rating,
       sum(votes_once)::BIGINT AS corrected_votes, count(DISTINCT sk_episode) AS unique_episodes
FROM rating_rows_by_episode
GROUP BY ALL
