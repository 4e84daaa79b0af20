SELECT late.row_id, artist_id, late.delivery_id, max(newer.delivery_id) AS newest_delivery_id
FROM artist_delta late JOIN artist_delta newer USING (artist_id)
WHERE newer.delivery_id > late.delivery_id AND newer.arrived_at < late.arrived_at
GROUP BY 1, 2, 3
