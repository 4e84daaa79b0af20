accepted_artists AS (
    SELECT * FROM artist_delta WHERE delivery_id IN (
        SELECT delivery_id FROM artist_delta GROUP BY 1 HAVING count(DISTINCT artist_id) = count(*))
)
