-- The weighted links between people and the series that they are known for and credited on.
SELECT sk_title, sk_person,
       'kwn_t_grp_' || dense_rank() OVER (ORDER BY sk_title) AS sk_kwn_title_group,
       1 / count(*) OVER (PARTITION BY sk_person) AS weighting_factor_grp
FROM dim_filter JOIN name_basics ON nconst = sk_person
WHERE list_contains(string_split(known_for_titles, ','), sk_title)
