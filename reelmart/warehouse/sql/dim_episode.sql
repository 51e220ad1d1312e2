-- The episodes of credited series.
SELECT tconst AS sk_episode, sk_title, season_number AS sk_season, episode_number AS episode_num
FROM typed_episodes JOIN series ON parent_tconst = sk_title
WHERE is_credited
