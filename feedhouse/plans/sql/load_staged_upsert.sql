WITH
-- include: artist_states
SELECT DISTINCT ON (artist_id)
       * EXCLUDE (delivery_id),
       delivery_id AS last_delivery_id,
       count(delivery_id) OVER (PARTITION BY artist_id) AS times_delivered
FROM artist_states ORDER BY delivery_id DESC NULLS LAST
