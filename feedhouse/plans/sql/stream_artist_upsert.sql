SELECT DISTINCT ON (artist_id) artist_id, name, is_actual_artist, view_url, delivery_id
FROM (FROM artist UNION ALL BY NAME FROM artist_delta)
WHERE artist_id IS NOT NULL
ORDER BY delivery_id DESC NULLS LAST, row_id DESC
