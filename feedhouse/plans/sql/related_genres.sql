WITH members AS (
    SELECT genre_id, artist_id, count(*) OVER (PARTITION BY genre_id) AS artists
    FROM genre_artist JOIN genre USING (genre_id) JOIN artist USING (artist_id)
    WHERE is_actual_artist = 1
    GROUP BY 1, 2
)
SELECT a.genre_id,
       (row_number() OVER (PARTITION BY a.genre_id ORDER BY count(*) DESC, b.genre_id))::INT
           AS place,
       b.genre_id AS related_genre_id,
       count(*) AS shared_artists,
       count(*) / (a.artists + b.artists - count(*)) AS overlap
FROM members a JOIN members b ON a.artist_id = b.artist_id AND a.genre_id != b.genre_id
GROUP BY a.genre_id, b.genre_id, a.artists, b.artists
QUALIFY place <= 5
