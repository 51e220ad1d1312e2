-- The series of the season snapshot from the most voted down.
SELECT row_number() OVER (ORDER BY sum(s.total_votes) DESC, sk_title)::INTEGER AS rank_no,
       sk_title, primary_title, sum(s.total_votes)::BIGINT AS total_votes, count(*) AS seasons,
       sum(s.num_episodes)::BIGINT AS num_episodes
FROM seasons s
GROUP BY sk_title, primary_title
