SELECT artist_id,
       name,
       row_number() OVER (PARTITION BY name ORDER BY artist_id) AS copy_no,
       count(*) OVER (PARTITION BY name) AS number_of_duplicates,
       min(artist_id) OVER (PARTITION BY name) AS first_artist_id
FROM artist QUALIFY number_of_duplicates > 1
