-- The rating rows, with the votes of an episode on only one of its rows.
SELECT *, if(row_number() OVER (PARTITION BY sk_episode) = 1, num_votes, 0) AS votes_once
FROM rating_rows
