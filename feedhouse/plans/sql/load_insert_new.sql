WITH
-- include: accepted_artists
SELECT DISTINCT ON (artist_id) artist_id, name, is_actual_artist, view_url, delivery_id
FROM accepted_artists ANTI JOIN artist USING (artist_id)
ORDER BY delivery_id
