SELECT min(genre_id) AS first_genre_id,
       min(name) AS genre_name,
       count(*) AS number_of_duplicates,
       count(DISTINCT name) AS spellings,
       string_agg(genre_id, ',' ORDER BY genre_id) AS genre_id_list
FROM genre GROUP BY strip_accents(upper(name)) HAVING count(*) > 1
