-- Every two people with their number of shared series.
SELECT a.sk_person AS person1_id, b.sk_person AS person2_id, count(*) AS shared_titles_count
FROM dim_filter a JOIN dim_filter b USING (sk_title)
WHERE a.sk_person < b.sk_person
GROUP BY ALL
