SELECT name, artist_id FROM artist WHERE is_actual_artist = 0
