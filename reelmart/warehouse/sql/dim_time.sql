-- The calendar years with their decade, television era and period.
SELECT (year - 1899)::INTEGER AS sk_time, year::INTEGER AS year,
       (year // 10 * 10)::INTEGER AS decade,
       CASE WHEN year < 1980 THEN 'Classic Era' WHEN year < 2000 THEN 'Cable Era'
            WHEN year < 2013 THEN 'Quality Era' ELSE 'Streaming Era' END AS tv_era,
       CASE WHEN year < 2000 THEN 'Before 2000' WHEN year < 2010 THEN '2000-2009'
            WHEN year < 2020 THEN '2010-2019' ELSE '2020+' END AS period
FROM generate_series(1900, 2030) years(year)
