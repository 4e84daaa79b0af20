-- include: accepted_artists
, artist_states AS (
    SELECT artist_id, name, is_actual_artist, view_url, delivery_id FROM accepted_artists
    UNION ALL
    SELECT artist_id, name, is_actual_artist, view_url, NULL FROM artist
)
