SELECT genre_id,
       artist_id,
       max(is_primary) AS is_primary,
       count(*) AS copies,
       count(DISTINCT [is_primary]) > 1 AS conflicting
FROM genre_artist GROUP BY 1, 2
