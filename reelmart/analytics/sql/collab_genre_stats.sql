-- Each genre's number of pairs and their mean, median and greatest strength.
SELECT genre, count(*) AS pairs_count,
       round(avg(shared_titles_count)::DECIMAL(28, 10), 2)::DOUBLE AS avg_shared_titles,
       median(shared_titles_count) AS median_shared_titles,
       max(shared_titles_count) AS max_shared_titles
FROM collab_pairs
GROUP BY genre
