WITH
-- include: accepted_links
, latest AS (
    SELECT DISTINCT ON (genre_id, artist_id) * FROM accepted_links ORDER BY delivery_id DESC
)
SELECT genre_id,
       artist_id,
       if(delivery_id IS NULL, genre_artist.is_primary, latest.is_primary) AS is_primary,
       delivery_id
FROM genre_artist LEFT JOIN latest USING (genre_id, artist_id)
