accepted_links AS (
    SELECT * FROM genre_artist_delta WHERE delivery_id IN (
        SELECT delivery_id FROM genre_artist_delta GROUP BY 1
        HAVING least(count(genre_id), count(artist_id), count(DISTINCT (genre_id, artist_id)))
               = count(*))
)
