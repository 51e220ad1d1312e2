-- The twenty-five strongest career peaks.
SELECT row_number() OVER (ORDER BY participations_in_decade DESC, sk_person)::INTEGER AS rank_no,
       sk_person, primary_name, c.* EXCLUDE (sk_person)
FROM careers c LEFT JOIN dim_person USING (sk_person)
QUALIFY rank_no <= 25
