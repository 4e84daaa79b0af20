SELECT name AS genre_name,
       count(*) AS number_of_duplicates,
       string_agg(genre_id, ',' ORDER BY genre_id) AS genre_id_list
FROM genre GROUP BY 1 HAVING count(*) > 1 ORDER BY 1 NULLS FIRST
