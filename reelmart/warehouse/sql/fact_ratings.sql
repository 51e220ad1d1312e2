-- One row per credit with a known profession on a rated episode.
SELECT sk_episode, nconst AS sk_person, sk_profession, sk_genre_group,
       average_rating::DOUBLE AS average_rating, num_votes
FROM title_principals
JOIN title_ratings USING (tconst)
JOIN dim_episode ON sk_episode = tconst
JOIN dim_title USING (sk_title)
JOIN dim_profession ON profession_nm = category
