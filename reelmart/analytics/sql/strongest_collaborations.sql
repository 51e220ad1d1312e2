-- The thirty pairs who share most series.
SELECT row_number() OVER (ORDER BY shared_titles_count DESC, person1_id, person2_id)::INTEGER
           AS rank_no,
       p.*, a.primary_name AS person1_name, b.primary_name AS person2_name
FROM series_pairs p
LEFT JOIN dim_person a ON a.sk_person = person1_id
LEFT JOIN dim_person b ON b.sk_person = person2_id
QUALIFY rank_no <= 30
